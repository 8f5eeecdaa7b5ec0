SELECT node_id, split_part(caption, ':', 1) AS label, substring(caption, strpos(caption, ':') + 1) AS name
FROM node_captions
WHERE caption IS NOT NULL
