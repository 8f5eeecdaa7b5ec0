SELECT DISTINCT user_id, label, min(name) AS name
FROM interest_spans
WHERE cleared_at IS NULL
GROUP BY event_id, user_id, label
