-- The kept edges of every dump, from both ends.
WITH edges AS (
    SELECT * FROM dump_records JOIN dump_totals USING (dataset, file_name)
    WHERE kind = 'edge' AND reason IS NULL
)
SELECT dataset, age, element_id AS edge_id, src_id AS node_id, dst_id AS neighbor_id, edge_type FROM edges
UNION
SELECT dataset, age, element_id, dst_id, src_id, edge_type FROM edges
