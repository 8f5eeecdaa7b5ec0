WITH decimals AS (
    SELECT rank, antecedent, consequent,
           [measure::VARCHAR::DECIMAL(38, 6)::VARCHAR FOR measure IN [confidence, lift, support]] AS measures
    FROM top_rules
)
SELECT rank,
       '[''' || array_to_string(antecedent, ''', ''') || '''] --> [''' || consequent || '''], '
           || array_to_string(measures, ', ') AS rule_line
FROM decimals
