SELECT d.dataset, file_name, CASE WHEN file_name IS NULL THEN 'no_dump' ELSE 'loaded' END AS status,
       node_count, edge_count, rejected_lines
FROM (SELECT DISTINCT dataset FROM dump_lines) d LEFT JOIN dump_totals t ON t.dataset = d.dataset AND age = 1
