-- One row per dump. A dataset's last dump has the age 1.
SELECT dataset, file_name,
       count(*) FILTER (reason IS NULL AND kind = 'node') AS node_count,
       count(*) FILTER (reason IS NULL AND kind = 'edge') AS edge_count,
       count(reason) AS rejected_lines,
       row_number() OVER (PARTITION BY dataset ORDER BY file_name DESC) AS age,
       count(*) OVER (PARTITION BY dataset) AS dumps
FROM dump_records
GROUP BY dataset, file_name
