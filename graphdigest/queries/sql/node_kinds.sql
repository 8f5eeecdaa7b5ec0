SELECT node_id, coalesce(labels[1], '') AS node_kind FROM graph_nodes
