-- uses: rule_results_long, dim_snapshot, lookup_dimensions
SELECT snapshot, rule_id, snapshot_key, member_key AS rule_key, rule_name, severity, count(*) AS row_count,
    count(*) FILTER (status = 'PASS') AS passed, count(*) FILTER (status = 'FAIL') AS failed,
    count(*) FILTER (status = 'NOT_APPLICABLE') AS not_applicable,
    CAST((20000 * (passed + failed) + row_count) // (2 * row_count) * 0.01 AS DECIMAL(5, 2)) AS coverage_pct
FROM rule_results_long JOIN dim_snapshot USING (snapshot) JOIN rule_catalog USING (rule_id)
JOIN lookup_dimensions ON dimension_name = 'rule' AND member = rule_id
GROUP BY snapshot, rule_id, snapshot_key, member_key, rule_name, severity
