WITH found AS (
    SELECT label, count(DISTINCT node_id) AS node_count, list_sort(list_distinct(list(DISTINCT key))) AS properties
    FROM labelled_nodes LEFT JOIN node_properties USING (node_id)
    GROUP BY label
)
SELECT label, (row_number() OVER (ORDER BY label) - 1)::INTEGER AS pos, node_count, properties,
       coalesce(
           [p FOR p IN ['name', 'title', 'label', 'id', 'uid', 'username', 'code'] IF list_contains(properties, p)][1],
           properties[1]
       ) AS default_property
FROM found
