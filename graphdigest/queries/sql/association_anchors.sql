WITH roles AS (
    SELECT request_id, used_mode, node_id, true AS seed FROM request_seeds
    UNION ALL
    SELECT request_id, used_mode, unnest((SELECT list(node_id) FROM rule_nodes)), false FROM distinct_requests
)
SELECT request_id, node_id, bool_or(seed) AS is_seed, bool_or(NOT seed) AS is_rule_node
FROM roles
WHERE used_mode = 'Association'
GROUP BY request_id, node_id
