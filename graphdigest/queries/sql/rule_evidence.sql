SELECT rank, antecedent, consequent, coalesce(p.relationships, []) AS relationships, count(node_ids) AS path_count
FROM top_rules LEFT JOIN general_summary p ON node_ids[-1] = consequent AND list_contains(antecedent, node_ids[1])
GROUP BY rank, antecedent, consequent, p.relationships
