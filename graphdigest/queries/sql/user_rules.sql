WITH concerned AS (
    SELECT DISTINCT user_id, antecedent, consequent, lift
    FROM interest_seeds JOIN mine_graph ON node_id = consequent OR list_contains(antecedent, node_id)
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY lift DESC, antecedent, consequent))::INTEGER AS rank,
       antecedent, consequent, lift
FROM concerned
QUALIFY rank <= 5
