SELECT node_ids[hop] AS source_id, node_ids[hop + 1] AS target_id, edge_ids[hop] AS edge_id,
       relationships[hop] AS edge_type
FROM (SELECT *, unnest(range(1, len(node_ids))) AS hop FROM general_summary)
