SELECT v.request_id, v.node_id, label, name, s.node_id IS NOT NULL AS is_seed
FROM (SELECT DISTINCT request_id, unnest(node_ids) AS node_id FROM personalized_summary) v
LEFT JOIN caption_halves c ON c.node_id = v.node_id
LEFT JOIN request_seeds s ON s.request_id = v.request_id AND s.node_id = v.node_id
