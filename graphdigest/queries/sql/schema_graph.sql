SELECT coalesce(s.node_kind, '') AS source_kind, edge_type, coalesce(t.node_kind, '') AS target_kind,
       count(*) AS edge_count, count(DISTINCT src_id) AS source_nodes, count(DISTINCT dst_id) AS target_nodes
FROM graph_edges
LEFT JOIN node_kinds s ON s.node_id = src_id
LEFT JOIN node_kinds t ON t.node_id = dst_id
GROUP BY ALL
