-- Each node's name under the first label of the catalog that it carries.
SELECT node_id, pos, name FROM node_names QUALIFY pos = min(pos) OVER (PARTITION BY node_id)
