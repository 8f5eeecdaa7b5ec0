SELECT edge_type,
       count(*) AS edge_count,
       list_sort(list_distinct(flatten(list(coalesce(s.labels, []))))) AS source_labels,
       list_sort(list_distinct(flatten(list(coalesce(t.labels, []))))) AS target_labels,
       list_sort(list_distinct(flatten(list([p.key FOR p IN map_entries(e.props)
           IF p.value IS NOT NULL])))) AS properties
FROM graph_edges e
LEFT JOIN graph_nodes s ON s.node_id = src_id
LEFT JOIN graph_nodes t ON t.node_id = dst_id
GROUP BY edge_type
