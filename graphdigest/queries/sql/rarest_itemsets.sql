SELECT (row_number() OVER (ORDER BY freq, items))::INTEGER AS rank, items, freq
FROM subset_counts
WHERE freq >= (SELECT min_count FROM support_search)
QUALIFY rank <= 100
