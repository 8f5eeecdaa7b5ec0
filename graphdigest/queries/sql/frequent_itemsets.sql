SELECT items, freq FROM subset_counts WHERE freq >= 3
