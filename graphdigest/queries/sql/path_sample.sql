SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY node_ids, edge_ids))::INTEGER AS rank,
       node_ids, edge_ids, path_nodes, relationships
FROM personalized_summary
QUALIFY rank <= 50
