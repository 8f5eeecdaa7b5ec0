-- Every subset of every basket is counted, and every count is tried.
WITH counts AS MATERIALIZED (
    SELECT [items[i] FOR i IN range(1, len(items) + 1) IF (mask >> (i - 1)) & 1 = 1] AS subset, count(*) AS freq
    FROM (SELECT items, unnest(range(1, 1 << len(items))) AS mask FROM baskets)
    GROUP BY 1
), splits AS (
    SELECT [item FOR item IN subset IF item <> consequent] AS antecedent, consequent, freq
    FROM (SELECT *, unnest(subset) AS consequent FROM counts)
), confident AS MATERIALIZED (
    SELECT antecedent, consequent, s.freq / x.freq AS confidence,
           (s.freq / x.freq) / (y.freq / (SELECT count(*) FROM baskets)) AS lift,
           s.freq / (SELECT count(*) FROM baskets) AS support, s.freq
    FROM splits s JOIN counts x ON x.subset = antecedent JOIN counts y ON y.subset = [consequent]
    WHERE 2 * s.freq >= x.freq
), mentions AS MATERIALIZED (
    SELECT DISTINCT freq, unnest(list_append(antecedent, consequent)) AS node_id FROM confident
), chosen AS (
    SELECT min_count, count(DISTINCT node_id) AS rule_node_count
    FROM (SELECT DISTINCT freq AS min_count FROM mentions) JOIN mentions ON freq >= min_count
    GROUP BY min_count
    HAVING rule_node_count >= 0.02::DOUBLE * (SELECT count(*) FROM graph_nodes)
    ORDER BY min_count DESC
    LIMIT 1
)
SELECT antecedent, consequent, confidence, lift, support, min_count, rule_node_count
FROM confident JOIN chosen ON freq >= min_count
