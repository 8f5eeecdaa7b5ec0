SELECT node_id, CASE WHEN pos IS NULL THEN 'Unknown' ELSE name END AS display_name
FROM graph_nodes LEFT JOIN first_names USING (node_id)
