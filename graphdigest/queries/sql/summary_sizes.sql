WITH users AS (
    SELECT DISTINCT user_id FROM interest_events
), degrees AS (
    SELECT node_id AS neighbor_id, count(*) AS degree FROM undirected_adjacency GROUP BY node_id
), seeded AS (
    SELECT user_id, count(DISTINCT node_id) AS seeds, count(edge_id) AS one_edge, sum(degree) AS any_length
    FROM interest_seeds LEFT JOIN undirected_adjacency USING (node_id) LEFT JOIN degrees USING (neighbor_id)
    GROUP BY user_id
), anchors AS (
    SELECT user_id, node_id FROM interest_seeds
    UNION
    SELECT user_id, unnest((SELECT list(node_id) FROM rule_nodes)) FROM users
), meetings AS (
    SELECT user_id, neighbor_id AS node_id, count(*) AS edges
    FROM anchors JOIN undirected_adjacency USING (node_id) GROUP BY 1, 2
), connected AS (
    SELECT m.user_id, sum(edges * (edges - 1) + CASE WHEN a.node_id IS NULL THEN 0 ELSE edges END) AS paths
    FROM meetings m LEFT JOIN anchors a ON a.user_id = m.user_id AND a.node_id = m.node_id
    GROUP BY m.user_id
)
SELECT user_id, coalesce(seeds, 0) AS seed_count, coalesce(one_edge, 0) AS strict_paths,
       coalesce(any_length, 0)::BIGINT AS loose_paths, coalesce(paths, 0)::BIGINT AS association_paths
FROM users LEFT JOIN seeded USING (user_id) LEFT JOIN connected USING (user_id)
