SELECT event_id, user_id, CASE WHEN is_valid THEN 'saved' ELSE 'not_found' END AS outcome, actual_name
FROM interest_lookup
