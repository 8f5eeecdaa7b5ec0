WITH counts AS (
    SELECT items, count(*) FILTER (node_id % 5 <> 0) AS trained, count(*) FILTER (node_id % 5 = 0) AS tested
    FROM basket_subsets
    GROUP BY items
    HAVING trained >= 3 AND trained * 2000 >= (SELECT count(*) FROM baskets WHERE node_id % 5 <> 0)
), splits AS (
    SELECT [item FOR item IN items IF item <> consequent] AS antecedent, *
    FROM (SELECT *, unnest(items) AS consequent FROM counts)
)
SELECT antecedent, consequent, s.trained / x.trained AS train_confidence, x.tested AS test_matches,
       s.tested AS test_hits, s.tested / nullif(x.tested, 0) AS test_confidence
FROM splits s JOIN counts x ON x.items = antecedent
WHERE 2 * s.trained >= x.trained
