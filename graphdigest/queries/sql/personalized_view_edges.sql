SELECT request_id, edge_ids[hop] AS edge_id, node_ids[hop] AS source_id, node_ids[hop + 1] AS target_id,
       relationships[hop] AS edge_type, count(*) AS walks
FROM (SELECT *, unnest(range(1, len(node_ids))) AS hop FROM personalized_summary)
GROUP BY ALL
