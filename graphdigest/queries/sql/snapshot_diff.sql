SELECT dataset, kind, element_id,
       CASE WHEN max(age) = 1 THEN 'added' WHEN min(age) = 2 THEN 'removed' ELSE 'changed' END AS change_type
FROM dump_records JOIN dump_totals USING (dataset, file_name)
WHERE dumps > 1 AND age <= 2 AND reason IS NULL
GROUP BY dataset, kind, element_id
HAVING count(*) = count(DISTINCT (labels, src_id, dst_id, edge_type, props))
