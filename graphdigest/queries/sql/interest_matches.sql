-- Every add with each node that it names.
SELECT event_id, user_id, event_time, e.label, node_id, name
FROM distinct_events e JOIN node_names n ON n.label = e.label AND lower(n.name) = lower(e.typed_name)
WHERE action = 'add'
