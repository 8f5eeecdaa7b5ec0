SELECT (SELECT count(*) FROM graph_nodes) AS node_count,
       (SELECT count(*) FROM graph_nodes WHERE len(labels) = 0) AS unlabelled_nodes,
       (SELECT count(*) FROM graph_edges) AS edge_count,
       (SELECT count(*) FROM graph_edges WHERE src_id = dst_id) AS self_loops
