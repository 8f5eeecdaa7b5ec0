SELECT edge_type,
       [entry FOR entry IN [
            regexp_replace(cell, '^\s+|\s+$', '', 'g')
            FOR cell IN string_split(translate(coalesce(property_list, ''), '[]', ''), ',')
        ] IF entry <> ''] AS properties
FROM edge_types
WHERE line_no > 1 AND edge_type IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY edge_type)
