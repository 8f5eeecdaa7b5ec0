WITH ends AS (
    SELECT src_id AS node_id, dst_id AS other_id, edge_type, true AS is_outgoing FROM summary_subgraph
    UNION ALL
    SELECT dst_id, src_id, edge_type, false FROM summary_subgraph
), level0 AS (
    SELECT DISTINCT node_id, coalesce(node_kind, '') AS kind,
           min(node_id) OVER (PARTITION BY coalesce(node_kind, '')) AS group_id
    FROM ends LEFT JOIN node_kinds USING (node_id)
), traits0 AS (
    SELECT e.node_id, list_sort(list(DISTINCT {'type': edge_type, 'out': is_outgoing, 'to': group_id})) AS traits
    FROM ends e JOIN level0 o ON o.node_id = other_id GROUP BY 1
), level1 AS (
    SELECT node_id, kind, min(node_id) OVER (PARTITION BY g.group_id, traits) AS group_id
    FROM level0 g JOIN traits0 USING (node_id)
), traits1 AS (
    SELECT e.node_id, list_sort(list(DISTINCT {'type': edge_type, 'out': is_outgoing, 'to': group_id})) AS traits
    FROM ends e JOIN level1 o ON o.node_id = other_id GROUP BY 1
), level2 AS (
    SELECT node_id, kind, min(node_id) OVER (PARTITION BY g.group_id, traits) AS group_id
    FROM level1 g JOIN traits1 USING (node_id)
), members AS (
    SELECT *, count(*) OVER (PARTITION BY level, group_id) AS size
    FROM (SELECT 0 AS level, * FROM level0 UNION ALL SELECT 1, * FROM level1 UNION ALL SELECT 2, * FROM level2)
)
SELECT s.level, s.group_id AS source_group, edge_type, t.group_id AS target_group, s.kind AS source_kind,
       t.kind AS target_kind, s.size AS source_size, t.size AS target_size, count(*) AS edge_count
FROM summary_subgraph JOIN members s ON s.node_id = src_id JOIN members t ON t.node_id = dst_id AND t.level = s.level
GROUP BY ALL
