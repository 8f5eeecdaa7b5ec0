SELECT hop.*, here.caption AS node_caption, there.caption AS neighbor_caption
FROM undirected_adjacency hop
LEFT JOIN node_captions here ON here.node_id = hop.node_id
LEFT JOIN node_captions there ON there.node_id = hop.neighbor_id
