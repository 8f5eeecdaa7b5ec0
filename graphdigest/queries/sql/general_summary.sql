WITH leaving AS (
    SELECT * FROM captioned_hops WHERE node_id IN (SELECT node_id FROM rule_nodes)
), arriving AS (
    SELECT * FROM captioned_hops WHERE neighbor_id IN (SELECT node_id FROM rule_nodes)
)
SELECT [node_id, neighbor_id] AS node_ids, [edge_id] AS edge_ids,
       [node_caption, neighbor_caption] AS path_nodes, [edge_type] AS relationships
FROM leaving
WHERE neighbor_id IN (SELECT node_id FROM rule_nodes)
UNION ALL
SELECT [a.node_id, a.neighbor_id, b.neighbor_id], [a.edge_id, b.edge_id],
       [a.node_caption, a.neighbor_caption, b.neighbor_caption], [a.edge_type, b.edge_type]
FROM leaving a JOIN arriving b ON b.node_id = a.neighbor_id AND b.edge_id <> a.edge_id
