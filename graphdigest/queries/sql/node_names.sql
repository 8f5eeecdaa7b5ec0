-- Each node's name, possibly null, under every label of the catalog that it carries.
SELECT n.node_id, n.label, c.pos, p.value AS name
FROM labelled_nodes n
JOIN load_catalog c ON c.label = n.label
LEFT JOIN node_properties p ON p.node_id = n.node_id AND p.key = c.default_property
