SELECT dataset, antecedent, consequent,
       CASE WHEN max(age) = 1 THEN 'appeared' WHEN min(age) = 2 THEN 'vanished' ELSE 'kept' END AS status,
       max(confidence) FILTER (age = 2) AS old_confidence, max(lift) FILTER (age = 2) AS old_lift,
       max(confidence) FILTER (age = 1) AS new_confidence, max(lift) FILTER (age = 1) AS new_lift
FROM dump_rules JOIN dump_totals USING (dataset, age)
WHERE dumps > 1 AND age <= 2
GROUP BY dataset, antecedent, consequent
