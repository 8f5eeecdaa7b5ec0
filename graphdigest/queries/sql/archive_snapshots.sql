SELECT dataset, file_name, kind, element_id, labels, src_id, dst_id, edge_type, props, (age - 1)::INTEGER AS age
FROM dump_records JOIN dump_totals USING (dataset, file_name)
WHERE reason IS NULL
