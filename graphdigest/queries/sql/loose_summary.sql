WITH leaving AS MATERIALIZED (
    SELECT * FROM request_seeds JOIN captioned_hops USING (node_id) WHERE used_mode = 'Loose'
)
SELECT request_id, user_id, [node_id, neighbor_id] AS node_ids, [edge_id] AS edge_ids,
       [node_caption, neighbor_caption] AS path_nodes, [edge_type] AS relationships
FROM leaving
UNION ALL
SELECT request_id, user_id, [a.node_id, a.neighbor_id, b.neighbor_id], [a.edge_id, b.edge_id],
       [a.node_caption, a.neighbor_caption, b.neighbor_caption], [a.edge_type, b.edge_type]
FROM leaving a JOIN captioned_hops b ON b.node_id = a.neighbor_id AND b.edge_id <> a.edge_id
