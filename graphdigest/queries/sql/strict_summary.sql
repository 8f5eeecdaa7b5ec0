SELECT request_id, user_id, [node_id, neighbor_id] AS node_ids, [edge_id] AS edge_ids,
       [node_caption, neighbor_caption] AS path_nodes, [edge_type] AS relationships
FROM request_seeds JOIN captioned_hops USING (node_id)
WHERE used_mode = 'Strict'
