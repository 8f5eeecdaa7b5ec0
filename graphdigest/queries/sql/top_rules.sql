SELECT (row_number() OVER (ORDER BY lift DESC, antecedent, consequent))::INTEGER AS rank, *
FROM mine_graph
QUALIFY rank <= 50
