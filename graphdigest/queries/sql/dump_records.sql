-- Every line of every dump with its fields, and the reason for rejecting it or null.
WITH objects AS (
    SELECT line_id, dataset, file_name,
           CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text END::JSON AS record
    FROM dump_lines
    WHERE ends_with(file_name, '.dump')
), fields AS (
    SELECT *, record ->> 'kind' AS kind, record ->> 'type' AS edge_type,
           [CASE WHEN json_type(number) IN ('BIGINT', 'UBIGINT') THEN try_cast(number::VARCHAR AS BIGINT) END
            FOR number IN [record -> 'id', record -> 'src', record -> 'dst']] AS ids
    FROM objects
), sound AS (
    SELECT *, ids[1] AS element_id, ids[2] AS src_id, ids[3] AS dst_id,
           CASE WHEN record IS NULL THEN 'malformed'
                WHEN kind IS NULL OR kind NOT IN ('node', 'edge') THEN 'unknown_kind'
                WHEN ids[1] IS NULL OR (kind = 'edge' AND (ids[2] IS NULL OR ids[3] IS NULL OR edge_type IS NULL))
                    THEN 'incomplete' END AS fault
    FROM fields
), nodes AS (
    SELECT DISTINCT dataset, file_name, element_id FROM sound WHERE kind = 'node' AND fault IS NULL
)
SELECT l.line_id, l.dataset, l.file_name, kind, l.element_id,
       CASE WHEN kind = 'node' THEN coalesce((record -> 'labels')::VARCHAR[], []) END AS labels,
       CASE WHEN kind = 'edge' THEN src_id END AS src_id,
       CASE WHEN kind = 'edge' THEN dst_id END AS dst_id,
       CASE WHEN kind = 'edge' THEN edge_type END AS edge_type,
       coalesce(list_sort([p FOR p IN map_entries((record -> 'props')::MAP(VARCHAR, VARCHAR))
           IF p.value IS NOT NULL]), [])
           AS props,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN line_id > min(line_id) OVER (PARTITION BY l.dataset, l.file_name, kind, l.element_id, fault)
                THEN 'duplicate'
            WHEN kind = 'edge' AND (s.element_id IS NULL OR t.element_id IS NULL) THEN 'dangling' END AS reason
FROM sound l
LEFT JOIN nodes s ON s.dataset = l.dataset AND s.file_name = l.file_name AND s.element_id = l.src_id
LEFT JOIN nodes t ON t.dataset = l.dataset AND t.file_name = l.file_name AND t.element_id = l.dst_id
