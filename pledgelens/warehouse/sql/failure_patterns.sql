-- uses: collateral, outcomes
SELECT snapshot, currency, failed_rules, rule_count, level, count(*) AS row_count,
    sum(collateral_value) AS collateral_value, sum(balance) AS balance,
    sum(CAST(collateral_value AS DECIMAL(28, 2)) * (rule_count - 1)) AS overcounted_value
FROM collateral
JOIN (
    SELECT row_no, string_agg(rule_id, ', ' ORDER BY rule_id) AS failed_rules, CAST(count(*) AS INT) AS rule_count
    FROM outcomes WHERE active AND status = 'FAIL' GROUP BY row_no
) USING (row_no)
GROUP BY ALL
