-- Every snapshot's flagged rows with their place in that snapshot's work list.
-- uses: collateral, outcomes
SELECT c.*,
    row_number() OVER (PARTITION BY snapshot ORDER BY level_key DESC, ranking_balance DESC NULLS LAST, appraisal_id,
        parcel_id, province, canton, district, zone_name, property_type, appraiser_id, appraiser_active, currency,
        collateral_value, balance, ltv, value_date, own_rules) AS priority,
    priority <= (SELECT setting_value FROM run_settings WHERE setting_name = 'monthly_capacity') AS scheduled,
    own_rules
FROM collateral c
JOIN (
    SELECT row_no, string_agg(rule_id, ', ' ORDER BY rule_id) AS own_rules
    FROM outcomes WHERE active AND status = 'FAIL' GROUP BY row_no
) USING (row_no)
WHERE flagged
