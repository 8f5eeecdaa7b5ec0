SELECT make_timestamp(epoch_us(event_time))::DATE AS event_day, label, actual_name,
       count(*) AS add_count, count(DISTINCT user_id) AS user_count
FROM interest_lookup JOIN distinct_events USING (event_id, user_id)
WHERE is_valid
GROUP BY ALL
