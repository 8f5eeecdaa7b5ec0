SELECT r.* FROM dump_candidate_rules r JOIN dump_searches USING (dataset, age) WHERE freq >= min_count
