WITH label_like AS (
    SELECT node_id, arg_min(value, pos) AS value FROM node_properties JOIN load_catalog ON label = key GROUP BY node_id
)
SELECT node_id,
       labels[1] || ':' || CASE WHEN pos IS NULL THEN coalesce(value, node_id::VARCHAR)
                                ELSE coalesce(name, 'Unknown') END AS caption
FROM graph_nodes LEFT JOIN first_names USING (node_id) LEFT JOIN label_like USING (node_id)
