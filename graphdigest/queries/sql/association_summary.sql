WITH leaving AS MATERIALIZED (
    SELECT * FROM association_anchors JOIN distinct_requests USING (request_id) JOIN captioned_hops USING (node_id)
)
SELECT a.request_id, a.user_id, [a.node_id, a.neighbor_id] AS node_ids, [a.edge_id] AS edge_ids,
       [a.node_caption, a.neighbor_caption] AS path_nodes, [a.edge_type] AS relationships
FROM leaving a JOIN association_anchors z ON z.request_id = a.request_id AND z.node_id = a.neighbor_id
UNION ALL
SELECT a.request_id, a.user_id, [a.node_id, a.neighbor_id, b.node_id], [a.edge_id, b.edge_id],
       [a.node_caption, a.neighbor_caption, b.node_caption], [a.edge_type, b.edge_type]
FROM leaving a JOIN leaving b
    ON b.request_id = a.request_id AND b.neighbor_id = a.neighbor_id AND b.edge_id <> a.edge_id
