SELECT edge_id, src_id, dst_id, edge_type, list_sort([p FOR p IN map_entries(props) IF p.value IS NOT NULL]) AS props
FROM graph_edges
WHERE edge_id IN (SELECT edge_id FROM summary_edges)
