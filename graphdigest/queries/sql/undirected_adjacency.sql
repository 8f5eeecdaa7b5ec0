SELECT edge_id, src_id AS node_id, dst_id AS neighbor_id, edge_type, true AS is_forward FROM graph_edges
UNION ALL
SELECT edge_id, dst_id, src_id, edge_type, false FROM graph_edges WHERE src_id <> dst_id
