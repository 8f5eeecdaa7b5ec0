SELECT e.event_id, e.user_id, count(node_id) AS node_count, min(name) AS actual_name, count(node_id) > 0 AS is_valid
FROM distinct_events e LEFT JOIN interest_matches m ON m.event_id = e.event_id
WHERE action = 'add'
GROUP BY e.event_id, e.user_id
