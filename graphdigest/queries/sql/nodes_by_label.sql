SELECT node_id, labels, list_sort([p FOR p IN map_entries(props) IF p.value IS NOT NULL]) AS props
FROM graph_nodes
WHERE list_contains(labels, 'Person')
