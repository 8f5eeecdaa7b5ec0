SELECT (SELECT count(*) FROM graph_nodes) AS node_count, (SELECT count(*) FROM baskets) AS basket_count,
       step, step < 10 AS converged, min_support, 0.5::DOUBLE AS min_confidence, min_count, rule_node_count
FROM rule_coverage
WHERE meets_target OR step = 10
ORDER BY step
LIMIT 1
