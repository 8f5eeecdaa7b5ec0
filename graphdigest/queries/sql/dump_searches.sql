WITH RECURSIVE steps AS (
    SELECT dataset, age, node_count, count(items) AS basket_count, 0 AS step, 0.1::DOUBLE AS min_support
    FROM dump_totals LEFT JOIN dump_baskets USING (dataset, age)
    GROUP BY dataset, age, node_count
    UNION ALL
    SELECT dataset, age, node_count, basket_count, step + 1, min_support / 1.5::DOUBLE FROM steps WHERE step < 10
), mentions AS (
    SELECT DISTINCT dataset, age, freq, unnest(list_append(antecedent, consequent)) AS node_id FROM dump_candidate_rules
), covered AS (
    SELECT s.dataset, s.age, node_count, basket_count, step, ceil(min_support * basket_count) AS min_count,
           count(DISTINCT node_id) AS rule_node_count
    FROM steps s LEFT JOIN mentions m
        ON m.dataset = s.dataset AND m.age = s.age AND freq >= ceil(min_support * basket_count)
    GROUP BY ALL
)
SELECT * FROM covered
WHERE step = 10 OR rule_node_count >= 0.02::DOUBLE * node_count
QUALIFY step = min(step) OVER (PARTITION BY dataset, age)
