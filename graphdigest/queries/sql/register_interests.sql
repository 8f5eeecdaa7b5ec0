SELECT user_id, label, list(name ORDER BY name) AS names FROM stream_interest_profiles GROUP BY user_id, label
