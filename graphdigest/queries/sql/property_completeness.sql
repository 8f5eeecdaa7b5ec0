WITH totals AS (
    SELECT label, count(*) AS nodes FROM labelled_nodes GROUP BY label
), counts AS (
    SELECT label, key AS property,
           count(*) FILTER (lower(value) <> 'unknown') AS known_count,
           count(*) FILTER (lower(value) = 'unknown') AS unknown_count
    FROM labelled_nodes JOIN node_properties USING (node_id)
    GROUP BY ALL
)
SELECT label, property, known_count, unknown_count,
       nodes - known_count - unknown_count AS missing_count, known_count / nodes AS known_share
FROM counts JOIN totals USING (label)
