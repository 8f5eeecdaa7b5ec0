-- All rules with a confidence of at least 0.5, with the number of baskets behind each.
WITH picks AS (
    SELECT items, freq, unnest(items) AS consequent FROM subset_counts WHERE len(items) > 1
), splits AS (
    SELECT [item FOR item IN items IF item <> consequent] AS antecedent, consequent, freq FROM picks
)
SELECT antecedent, consequent, s.freq / x.freq AS confidence,
       (s.freq / x.freq) / (y.freq / (SELECT count(*) FROM baskets)) AS lift,
       s.freq / (SELECT count(*) FROM baskets) AS support,
       s.freq, x.freq AS antecedent_freq
FROM splits s
JOIN subset_counts x ON x.items = antecedent
JOIN subset_counts y ON y.items = [consequent]
WHERE 2 * s.freq >= x.freq
