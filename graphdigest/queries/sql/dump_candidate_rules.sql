-- The confident rules of each dump, down to a support below that of the last step.
WITH counts AS (
    SELECT dataset, age, basket_count,
           [items[i] FOR i IN range(1, len(items) + 1) IF (mask >> (i - 1)) & 1 = 1] AS subset, count(*) AS freq
    FROM (SELECT *, unnest(range(1, 1 << len(items))) AS mask FROM dump_baskets)
    GROUP BY 1, 2, 3, 4
    HAVING count(*) * 600 >= basket_count
), splits AS (
    SELECT [item FOR item IN subset IF item <> consequent] AS antecedent, *
    FROM (SELECT *, unnest(subset) AS consequent FROM counts)
)
SELECT s.dataset, s.age, antecedent, consequent, s.freq, s.freq / x.freq AS confidence,
       (s.freq / x.freq) / (y.freq / s.basket_count) AS lift
FROM splits s
JOIN counts x ON x.dataset = s.dataset AND x.age = s.age AND x.subset = antecedent
JOIN counts y ON y.dataset = s.dataset AND y.age = s.age AND y.subset = [consequent]
WHERE 2 * s.freq >= x.freq
