SELECT items, count(*) AS freq
FROM basket_subsets
GROUP BY items
HAVING count(*) * 2000 >= (SELECT count(*) FROM baskets)
