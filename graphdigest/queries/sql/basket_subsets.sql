-- The non-empty subsets of every basket, without the nodes that are too rare for any threshold in use.
WITH members AS (
    SELECT node_id, unnest(items) AS item FROM baskets
), common AS (
    SELECT * FROM members
    QUALIFY count(*) OVER (PARTITION BY item) * 2000 >= (SELECT count(*) FROM baskets WHERE node_id % 5 <> 0)
), shortened AS (
    SELECT node_id, list(item ORDER BY item) AS kept FROM common GROUP BY node_id
), masks AS (
    SELECT node_id, kept, unnest(range(1, 1 << len(kept))) AS mask FROM shortened
)
SELECT node_id, [kept[i] FOR i IN range(1, len(kept) + 1) IF (mask >> (i - 1)) & 1 = 1] AS items FROM masks
