SELECT node_id, label, name
FROM (SELECT DISTINCT unnest(node_ids) AS node_id FROM general_summary) LEFT JOIN caption_halves USING (node_id)
