-- The warehouse checks without their names.
-- uses: validation_control, extract_incidents, collateral, fact_incident, active_balance, id_multiplicity, rule_coverage
-- uses: snapshot_transitions
WITH figures(check_no, expected, actual) AS (
    SELECT 1, (SELECT sum(processed) FROM validation_control), count(*) FROM collateral
    UNION ALL SELECT 2, count(*), count(DISTINCT [snapshot, appraisal_id, parcel_id]) FROM collateral
    UNION ALL SELECT 3, (SELECT count(*) FROM extract_incidents), count(*) FROM fact_incident
    UNION ALL SELECT 4, (SELECT sum(unreliable) FROM validation_control), count(*) FROM collateral
    WHERE level = 'UNRELIABLE'
    UNION ALL SELECT 5, (SELECT sum(review) FROM validation_control), count(*) FROM collateral WHERE level = 'REVIEW'
    UNION ALL SELECT 6, 0, count(*) FROM collateral WHERE geography_key = -1
    UNION ALL SELECT 7, 0, count(*) FROM collateral WHERE type_key = -1
    UNION ALL SELECT 8,
        (SELECT CAST(sum(balance) AS HUGEINT) FROM active_balance JOIN id_multiplicity USING (snapshot, appraisal_id)
            WHERE row_count = 1),
        CAST(sum(balance) AS HUGEINT) FROM collateral
    UNION ALL SELECT 9, (SELECT count(*) FROM collateral) * (SELECT count(*) FROM rule_catalog WHERE active),
        sum(row_count) FROM rule_coverage
    UNION ALL SELECT 10, count(DISTINCT appraisal_id), (SELECT count(*) FROM snapshot_transitions) FROM id_multiplicity
        WHERE snapshot IN ((SELECT min(snapshot) FROM appraisals), (SELECT max(snapshot) FROM appraisals))
    UNION ALL SELECT 11, sum(n_block), (SELECT count(*) FROM fact_incident WHERE severity = 'BLOCK') FROM collateral
)
SELECT check_no, CAST(expected AS DECIMAL(38, 0)) AS expected, CAST(actual AS DECIMAL(38, 0)) AS actual,
    CAST(expected - actual AS DECIMAL(38, 0)) AS difference, if(expected = actual, 'OK', 'FAILED') AS verdict,
    bool_and(coalesce(expected = actual, false)) OVER () AS published
FROM figures
