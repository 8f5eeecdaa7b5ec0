SELECT dataset, file_name, (row_number() OVER loads)::INTEGER AS load_no,
       lag(node_count, 1, 0) OVER loads AS nodes_before, lag(edge_count, 1, 0) OVER loads AS edges_before,
       node_count, edge_count
FROM dump_totals
WINDOW loads AS (PARTITION BY dataset ORDER BY file_name)
