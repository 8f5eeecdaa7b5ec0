SELECT node_kind, count(*) AS node_count, count(b.node_id) AS basket_owners, count(r.node_id) AS rule_nodes,
       count(s.node_id) AS summary_nodes, count(s.node_id) / count(*) AS kept_share
FROM node_kinds n
LEFT JOIN baskets b ON b.node_id = n.node_id
LEFT JOIN rule_nodes r ON r.node_id = n.node_id
LEFT JOIN summary_nodes s ON s.node_id = n.node_id
GROUP BY node_kind
