SELECT node_id,
       count(neighbor_id) AS neighbor_count,
       CASE WHEN count(neighbor_id) < 2 THEN 'below' WHEN count(neighbor_id) < 10 THEN 'inside' ELSE 'above' END AS band
FROM graph_nodes LEFT JOIN neighbor_sets USING (node_id)
GROUP BY node_id
