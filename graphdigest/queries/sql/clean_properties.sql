SELECT node_id,
       list_sort([p FOR p IN map_entries(n.props) IF lower(p.value) <> 'unknown']) AS props,
       len([p FOR p IN map_entries(n.props) IF lower(p.value) = 'unknown'])::INTEGER AS dropped_count
FROM graph_nodes n
