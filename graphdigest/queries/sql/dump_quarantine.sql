SELECT line_id, dataset, file_name, reason FROM dump_records WHERE reason IS NOT NULL
