SELECT DISTINCT event_id, user_id, event_time, action, label, typed_name FROM interest_events
