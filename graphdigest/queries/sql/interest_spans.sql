-- Every match with the time of the first clear that follows it, if any.
SELECT m.event_id, m.user_id, m.event_time, m.label, m.node_id, m.name, min(c.event_time) AS cleared_at
FROM interest_matches m
LEFT JOIN distinct_events c
    ON c.user_id = m.user_id AND c.action = 'clear' AND (c.event_time, c.event_id) > (m.event_time, m.event_id)
GROUP BY ALL
