SELECT DISTINCT user_id, node_id FROM interest_spans WHERE cleared_at IS NULL
