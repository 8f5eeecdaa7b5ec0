SELECT (SELECT count(*) FROM general_summary) AS path_count,
       (SELECT count(*) FROM summary_nodes) AS node_count,
       (SELECT count(*) FROM summary_subgraph) AS edge_count
