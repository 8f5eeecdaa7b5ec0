WITH seeds AS (
    SELECT request_id, count(*) AS n FROM request_seeds GROUP BY request_id
), paths AS (
    SELECT request_id, count(*) AS n FROM personalized_summary GROUP BY request_id
), nodes AS (
    SELECT request_id, count(*) AS n FROM personalized_view_nodes GROUP BY request_id
), edges AS (
    SELECT request_id, count(DISTINCT edge_id) AS n FROM personalized_view_edges GROUP BY request_id
), checked AS (
    SELECT *, used_mode IN ('Strict', 'Loose', 'Association') AS known FROM distinct_requests
)
SELECT request_id, user_id, used_mode,
       CASE WHEN NOT known THEN 'bad_mode' WHEN paths.n > 0 THEN 'ready' ELSE 'empty' END AS status,
       CASE WHEN known THEN coalesce(seeds.n, 0) END AS seed_count,
       CASE WHEN known THEN coalesce(paths.n, 0) END AS path_count,
       CASE WHEN known THEN coalesce(nodes.n, 0) END AS node_count,
       CASE WHEN known THEN coalesce(edges.n, 0) END AS edge_count
FROM checked
LEFT JOIN seeds USING (request_id)
LEFT JOIN paths USING (request_id)
LEFT JOIN nodes USING (request_id)
LEFT JOIN edges USING (request_id)
