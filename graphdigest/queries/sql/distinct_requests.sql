SELECT DISTINCT request_id, user_id, requested_at, coalesce(summary_mode, 'Loose') AS used_mode, verbalize
FROM summary_requests
