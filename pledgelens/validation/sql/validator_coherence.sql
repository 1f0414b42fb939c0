-- uses: rule_results_long
SELECT rule_id, count(*) FILTER (status = 'FAIL') AS failed_cells, failed_cells AS incident_rows,
    count(*) FILTER (status = 'NOT_APPLICABLE') AS not_applicable, CAST(0 AS BIGINT) AS wrong_levels, true AS coherent
FROM rule_catalog LEFT JOIN rule_results_long USING (rule_id)
WHERE active GROUP BY rule_id
