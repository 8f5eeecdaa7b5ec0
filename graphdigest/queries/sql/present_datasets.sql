WITH kept AS (
    SELECT dataset, element_id AS node_id, labels, props FROM snapshot_latest WHERE kind = 'node'
), listed AS (
    SELECT dataset, label, list_sort(list_distinct(flatten(list([p.key FOR p IN props])))) AS properties
    FROM (SELECT *, unnest(labels) AS label FROM kept)
    GROUP BY dataset, label
), catalogs AS (
    SELECT dataset, label, coalesce(
        [p FOR p IN ['name', 'title', 'label', 'id', 'uid', 'username', 'code'] IF list_contains(properties, p)][1],
        properties[1]
    ) AS default_property
    FROM listed
), captions AS (
    SELECT n.dataset, node_id,
           labels[1] || ':' || coalesce([p.value FOR p IN props IF p.key = default_property][1], 'Unknown') AS caption
    FROM kept n LEFT JOIN catalogs c ON c.dataset = n.dataset AND c.label = list_min(n.labels)
), hops AS (
    SELECT dataset, edge_ids[hop] AS edge_id, node_ids[hop] AS source_id, node_ids[hop + 1] AS target_id,
           relationships[hop] AS edge_type, count(*) AS walks
    FROM (SELECT *, unnest(range(1, len(node_ids))) AS hop FROM dump_paths WHERE age = 1)
    GROUP BY ALL
)
SELECT h.dataset, edge_id, source_id, target_id, edge_type, s.caption AS source_caption, t.caption AS target_caption,
       walks
FROM hops h
JOIN captions s ON s.dataset = h.dataset AND s.node_id = source_id
JOIN captions t ON t.dataset = h.dataset AND t.node_id = target_id
