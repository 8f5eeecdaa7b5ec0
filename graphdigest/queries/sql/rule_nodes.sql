SELECT node_id, count(*) FILTER (node_id <> consequent) AS antecedent_rules,
       count(*) FILTER (node_id = consequent) AS consequent_rules, max(lift) AS max_lift
FROM (SELECT *, unnest(list_append(antecedent, consequent)) AS node_id FROM mine_graph)
GROUP BY node_id
