-- uses: rule_coverage
SELECT rule_id, active, CAST(sum(row_count) AS BIGINT) AS evaluations,
    CAST(sum(not_applicable) AS BIGINT) AS not_applicable,
    sum(row_count - not_applicable) / sum(row_count) AS evaluated_share
FROM rule_catalog LEFT JOIN rule_coverage USING (rule_id) GROUP BY ALL
