SELECT request_id, used_mode, status, path_count FROM serve_summary_requests
