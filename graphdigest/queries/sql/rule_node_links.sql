SELECT node_ids[1] AS low_id, node_ids[-1] AS high_id,
       count(*) FILTER (len(edge_ids) = 1) AS direct_paths,
       count(*) FILTER (len(edge_ids) = 2) AS two_hop_paths,
       count(DISTINCT node_ids[2]) FILTER (len(edge_ids) = 2) AS middle_nodes
FROM general_summary
WHERE node_ids[1] < node_ids[-1]
GROUP BY 1, 2
