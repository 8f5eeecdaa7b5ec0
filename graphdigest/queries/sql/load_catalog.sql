WITH listed AS (
    SELECT label, min(line_no) AS first_line FROM node_labels WHERE label <> 'label' GROUP BY label
), typed AS (
    SELECT label, properties FROM node_type_lines QUALIFY line_no = min(line_no) OVER (PARTITION BY label)
)
SELECT label,
       (row_number() OVER (ORDER BY first_line) - 1)::INTEGER AS pos,
       coalesce(properties, []) AS properties,
       coalesce(
           [p FOR p IN ['name', 'title', 'label', 'id', 'uid', 'username', 'code'] IF list_contains(properties, p)][1],
           properties[1]
       ) AS default_property
FROM listed LEFT JOIN typed USING (label)
