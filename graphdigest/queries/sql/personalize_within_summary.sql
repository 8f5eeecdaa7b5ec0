SELECT request_id, node_ids, edge_ids, relationships
FROM (SELECT * FROM strict_summary UNION ALL SELECT * FROM loose_summary)
WHERE edge_ids[1] IN (SELECT edge_id FROM summary_edges) AND edge_ids[-1] IN (SELECT edge_id FROM summary_edges)
