SELECT node_id, neighbor_id, count(*) AS edge_count FROM undirected_adjacency GROUP BY ALL
