-- uses: compared_defects
SELECT snapshot, rule_id, count(*) FILTER (kind != 'UNEXPECTED') AS known,
    count(*) FILTER (kind != 'MISSED') AS detected,
    count(*) FILTER (kind = 'CORRECT') AS correct, known - correct AS missed, detected - correct AS unexpected,
    correct / nullif(known, 0) AS recall_rate, correct / nullif(detected, 0) AS precision_rate
FROM compared_defects GROUP BY snapshot, rule_id
