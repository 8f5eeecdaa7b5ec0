SELECT [coalesce(a.node_kind, ''), coalesce(b.node_kind, ''), coalesce(c.node_kind, '')][1:len(node_ids)] AS node_kinds,
       relationships, count(*) AS path_count, count(DISTINCT [node_ids[1], node_ids[-1]]) AS end_pairs
FROM general_summary
LEFT JOIN node_kinds a ON a.node_id = node_ids[1]
LEFT JOIN node_kinds b ON b.node_id = node_ids[2]
LEFT JOIN node_kinds c ON c.node_id = node_ids[3]
GROUP BY 1, 2
