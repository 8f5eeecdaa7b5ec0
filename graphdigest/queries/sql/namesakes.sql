SELECT label, lower(name) AS name_key, count(*) AS node_count, count(DISTINCT name) AS spelling_count,
       min(name) AS actual_name, min(node_id) AS first_node_id
FROM node_names
WHERE name IS NOT NULL
GROUP BY label, lower(name)
HAVING count(*) > 1
