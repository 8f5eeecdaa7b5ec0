SELECT r.antecedent, r.consequent, r.confidence, r.lift, r.support
FROM confident_rules r
ANTI JOIN confident_rules part
    ON part.consequent = r.consequent
    AND len(part.antecedent) < len(r.antecedent)
    AND list_has_all(r.antecedent, part.antecedent)
    AND part.freq * r.antecedent_freq >= r.freq * part.antecedent_freq
WHERE r.freq >= 3
