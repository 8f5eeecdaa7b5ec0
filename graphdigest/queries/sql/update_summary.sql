WITH inherited AS (
    SELECT * REPLACE (age - 1 AS age) FROM dump_paths WHERE age > 1
), changes AS (
    SELECT 'added' AS change_type, * FROM (SELECT * FROM dump_paths EXCEPT SELECT * FROM inherited)
    UNION ALL
    SELECT 'removed', * FROM (SELECT * FROM inherited EXCEPT SELECT * FROM dump_paths)
)
SELECT dataset, file_name, change_type, node_ids, edge_ids, relationships
FROM changes JOIN dump_totals USING (dataset, age)
