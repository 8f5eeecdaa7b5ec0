SELECT dataset, age, list_sort(list_distinct(list_append(list(neighbor_id), node_id))) AS items,
       count(*) OVER (PARTITION BY dataset, age) AS basket_count
FROM dump_hops
GROUP BY dataset, age, node_id
HAVING count(DISTINCT neighbor_id) BETWEEN 2 AND 9
