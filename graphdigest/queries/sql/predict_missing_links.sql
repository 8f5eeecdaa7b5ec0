SELECT node_id, consequent AS predicted_id, max(confidence) AS confidence, count(*) AS rule_count
FROM baskets JOIN mine_graph ON list_has_all(items, antecedent) AND NOT list_contains(items, consequent)
GROUP BY node_id, consequent
