WITH RECURSIVE steps AS (
    SELECT 0 AS step, 0.1::DOUBLE AS min_support
    UNION ALL
    SELECT step + 1, min_support / 1.5::DOUBLE FROM steps WHERE step < 10
), bounds AS (
    SELECT *, ceil(min_support * (SELECT count(*) FROM baskets))::BIGINT AS min_count FROM steps
), mentions AS (
    SELECT freq, consequent, unnest(list_append(antecedent, consequent)) AS node_id FROM confident_rules
)
SELECT step, min_support, min_count, count(*) FILTER (node_id = consequent) AS rule_count,
       count(DISTINCT node_id) AS rule_node_count,
       count(DISTINCT node_id) >= 0.02::DOUBLE * (SELECT count(*) FROM graph_nodes) AS meets_target
FROM bounds LEFT JOIN mentions ON freq >= min_count
GROUP BY step, min_support, min_count
