SELECT node_id, label, name, path_count, coalesce(antecedent_rules + consequent_rules, 0) AS rule_count,
    display_name, props
FROM summary_nodes
JOIN (
    SELECT node_id, count(*) AS path_count
    FROM (SELECT unnest(list_distinct(node_ids)) AS node_id FROM general_summary) GROUP BY node_id
) USING (node_id)
LEFT JOIN rule_nodes USING (node_id)
LEFT JOIN node_profiles USING (node_id)
