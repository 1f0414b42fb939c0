-- uses: rule_coverage
WITH latest AS (FROM rule_coverage WHERE snapshot = (SELECT max(snapshot) FROM appraisals))
SELECT rule_id, CAST(rank() OVER (ORDER BY coverage_pct, rule_id) AS INT) AS gap_rank, rule_name,
    passed + failed AS evaluated, failed,
    not_applicable, coverage_pct, (SELECT count(*) FROM latest WHERE not_applicable = 0) AS fully_covered_rules
FROM latest WHERE not_applicable > 0
