SELECT node_id, list_sort(list_distinct(list_append(list(neighbor_id), node_id))) AS items
FROM neighbor_sets
GROUP BY node_id
HAVING count(*) BETWEEN 2 AND 9
