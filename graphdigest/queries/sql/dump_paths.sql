-- The general summary of every dump, without captions.
WITH anchors AS (
    SELECT DISTINCT dataset, age, unnest(list_append(antecedent, consequent)) AS node_id FROM dump_rules
), leaving AS (
    SELECT * FROM dump_hops JOIN anchors USING (dataset, age, node_id)
), arriving AS (
    SELECT h.* FROM dump_hops h JOIN anchors a ON a.dataset = h.dataset AND a.age = h.age AND a.node_id = h.neighbor_id
)
SELECT dataset, age, [node_id, neighbor_id] AS node_ids, [edge_id] AS edge_ids, [edge_type] AS relationships
FROM (SELECT * FROM leaving INTERSECT SELECT * FROM arriving)
UNION ALL
SELECT a.dataset, a.age, [a.node_id, a.neighbor_id, b.neighbor_id], [a.edge_id, b.edge_id], [a.edge_type, b.edge_type]
FROM leaving a
JOIN arriving b ON b.dataset = a.dataset AND b.age = a.age AND b.node_id = a.neighbor_id AND b.edge_id <> a.edge_id
