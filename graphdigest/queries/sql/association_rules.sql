SELECT antecedent, consequent, confidence, lift, support FROM confident_rules WHERE freq >= 3
