WITH degrees AS (
    SELECT node_id AS neighbor_id, count(*) AS degree FROM undirected_adjacency GROUP BY node_id
)
SELECT label, lower(name) AS name_key, count(DISTINCT node_id) AS node_count, min(name) AS actual_name,
       count(edge_id) AS strict_paths, (count(edge_id) + coalesce(sum(degree - 1), 0))::BIGINT AS loose_paths
FROM node_names LEFT JOIN undirected_adjacency USING (node_id) LEFT JOIN degrees USING (neighbor_id)
WHERE name IS NOT NULL
GROUP BY label, lower(name)
