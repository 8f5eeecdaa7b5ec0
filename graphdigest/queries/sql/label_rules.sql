WITH members AS (
    SELECT node_id, 'label:' || label AS item FROM labelled_nodes
    UNION
    SELECT node_id, 'edge:' || edge_type FROM undirected_adjacency JOIN graph_nodes USING (node_id)
), total AS (
    SELECT count(*) AS nodes, ceil(0.1::DOUBLE * count(*)) AS min_count FROM graph_nodes
), common AS (
    SELECT * FROM members QUALIFY count(*) OVER (PARTITION BY item) >= (SELECT min_count FROM total)
), merged AS (
    SELECT kept, count(*) AS copies
    FROM (SELECT list(item ORDER BY item) AS kept FROM common GROUP BY node_id) GROUP BY kept
), counts AS (
    SELECT [kept[i] FOR i IN range(1, len(kept) + 1) IF (mask >> (i - 1)) & 1 = 1] AS items, sum(copies)::BIGINT AS freq
    FROM (SELECT *, unnest(range(1, 1 << len(kept))) AS mask FROM merged)
    GROUP BY 1
), splits AS (
    SELECT [item FOR item IN items IF item <> consequent] AS antecedent, consequent, freq
    FROM (SELECT *, unnest(items) AS consequent FROM counts WHERE freq >= (SELECT min_count FROM total))
)
SELECT antecedent, consequent, s.freq / x.freq AS confidence,
       (s.freq / x.freq) / (y.freq / (SELECT nodes FROM total)) AS lift, s.freq / (SELECT nodes FROM total) AS support
FROM splits s JOIN counts x ON x.items = antecedent JOIN counts y ON y.items = [consequent]
WHERE 2 * s.freq >= x.freq
