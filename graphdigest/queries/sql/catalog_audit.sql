WITH used AS (
    SELECT label, key AS property, count(*) AS nodes
    FROM labelled_nodes JOIN node_properties USING (node_id) GROUP BY ALL
), declared AS (
    SELECT DISTINCT label, unnest(properties) AS property, true AS is_declared FROM load_catalog
), pairs AS (
    SELECT * FROM used FULL JOIN declared USING (label, property)
)
SELECT label, property, coalesce(nodes, 0) AS node_count,
       CASE WHEN is_declared AND nodes > 0 THEN 'ok'
            WHEN is_declared THEN 'unused'
            WHEN pos IS NOT NULL THEN 'undeclared'
            ELSE 'unknown_label' END AS status,
       coalesce(property = default_property, false) AS is_default
FROM pairs LEFT JOIN load_catalog USING (label)
