-- Two texts are one edit apart if leaving out a code point of one, or the same position of both, makes them equal.
WITH misses AS (
    SELECT event_id, label, lower(typed_name) AS text
    FROM interest_lookup JOIN distinct_events USING (event_id)
    WHERE NOT is_valid AND typed_name IS NOT NULL
), typed AS (
    SELECT event_id, label, gap,
           CASE WHEN gap = 0 THEN text ELSE left(text, gap - 1) || substring(text, gap + 1) END AS rest
    FROM (SELECT *, unnest(range(length(text) + 1)) AS gap FROM misses)
), known AS (
    SELECT node_id, name, label, gap,
           CASE WHEN gap = 0 THEN text ELSE left(text, gap - 1) || substring(text, gap + 1) END AS rest
    FROM (SELECT *, lower(name) AS text, unnest(range(length(lower(name)) + 1)) AS gap FROM node_names)
)
SELECT event_id, min(name) AS suggestion, count(DISTINCT node_id) AS node_count
FROM typed t JOIN known k USING (label, rest)
WHERE t.gap = k.gap OR t.gap = 0 OR k.gap = 0
GROUP BY event_id
