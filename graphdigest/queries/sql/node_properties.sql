-- One row per node and non-null property.
SELECT node_id, entry.key AS key, entry.value AS value
FROM (SELECT node_id, unnest(map_entries(props)) AS entry FROM graph_nodes)
WHERE entry.value IS NOT NULL
