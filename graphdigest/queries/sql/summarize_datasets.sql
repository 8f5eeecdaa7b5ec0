WITH anchors AS (
    SELECT DISTINCT dataset, age, unnest(list_append(antecedent, consequent)) AS node_id FROM dump_rules WHERE age = 1
), leaving AS MATERIALIZED (
    SELECT * FROM dump_hops JOIN anchors USING (dataset, age, node_id)
), paths AS (
    SELECT a.dataset FROM leaving a JOIN anchors z ON z.dataset = a.dataset AND z.node_id = a.neighbor_id
    UNION ALL
    SELECT a.dataset FROM leaving a JOIN leaving b USING (dataset, neighbor_id) WHERE a.edge_id <> b.edge_id
)
SELECT s.dataset, file_name, s.node_count, basket_count, step, step < 10 AS converged,
       (SELECT count(*) FROM dump_rules r WHERE r.dataset = s.dataset AND r.age = 1) AS rule_count,
       rule_node_count,
       (SELECT count(*) FROM paths p WHERE p.dataset = s.dataset) AS path_count
FROM dump_searches s JOIN dump_totals t ON t.dataset = s.dataset AND t.age = s.age
WHERE s.age = 1
