-- The lines of the node types file with their lists parsed.
SELECT line_no, label,
       [entry FOR entry IN [
            regexp_replace(cell, '^\s+|\s+$', '', 'g')
            FOR cell IN string_split(translate(coalesce(property_list, ''), '[]', ''), ',')
        ] IF entry <> ''] AS properties
FROM node_types
WHERE line_no > 1 AND label IS NOT NULL
