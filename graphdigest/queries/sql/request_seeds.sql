SELECT DISTINCT request_id, user_id, used_mode, node_id
FROM distinct_requests JOIN interest_spans USING (user_id)
WHERE event_time <= requested_at AND (cleared_at IS NULL OR cleared_at > requested_at)
