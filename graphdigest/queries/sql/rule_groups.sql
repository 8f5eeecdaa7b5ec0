WITH RECURSIVE links AS (
    SELECT unnest(antecedent) AS one, consequent AS other FROM mine_graph
    UNION
    SELECT consequent, unnest(antecedent) FROM mine_graph
), reached AS (
    SELECT node_id, node_id AS member FROM rule_nodes
    UNION
    SELECT node_id, other FROM reached JOIN links ON one = member
), grouped AS (
    SELECT node_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY node_id
)
SELECT node_id, group_id, group_size, (sum(consequent_rules) OVER (PARTITION BY group_id))::BIGINT AS rule_count
FROM grouped JOIN rule_nodes USING (node_id)
