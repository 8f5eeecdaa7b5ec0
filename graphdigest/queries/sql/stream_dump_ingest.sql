SELECT dataset, file_name, node_count, edge_count, rejected_lines, age = 1 AS is_current FROM dump_totals
