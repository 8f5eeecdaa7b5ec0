WITH supersets AS (
    SELECT small.items, max(large.freq) AS freq
    FROM frequent_itemsets small
    JOIN (SELECT *, unnest(items) AS member FROM frequent_itemsets) large ON large.member = small.items[1]
    WHERE len(large.items) > len(small.items) AND list_has_all(large.items, small.items)
    GROUP BY small.items
)
SELECT f.items, f.freq, s.freq IS NULL AS is_maximal
FROM frequent_itemsets f LEFT JOIN supersets s ON s.items = f.items
WHERE s.freq IS DISTINCT FROM f.freq
