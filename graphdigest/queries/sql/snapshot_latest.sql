SELECT dataset, file_name, kind, element_id, labels, src_id, dst_id, edge_type, props
FROM dump_records JOIN dump_totals USING (dataset, file_name)
WHERE age = 1 AND reason IS NULL
