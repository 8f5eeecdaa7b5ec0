-- One row per node and label.
SELECT node_id, unnest(list_distinct(labels)) AS label FROM graph_nodes
