-- The work list without the wording of its detail.
-- uses: collateral, incident_digest
SELECT row_number() OVER (ORDER BY level_key DESC, ranking_balance DESC NULLS LAST, c.appraisal_id, c.parcel_id,
    province, canton,
        district, zone_name, property_type, appraiser_id, appraiser_active, currency, collateral_value, balance, ltv,
            value_date) AS priority,
    c.snapshot, c.appraisal_id, c.parcel_id, province, canton, district, zone_name, property_type, appraiser_id,
        appraiser_active,
    level, next_action, currency, collateral_value, balance, ltv, value_date, age_days, ranking_balance, failed_rules,
        owners,
    priority <= (SELECT setting_value FROM run_settings WHERE setting_name = 'monthly_capacity') AS scheduled
FROM collateral c
JOIN incident_digest d ON d.snapshot = c.snapshot AND d.appraisal_id IS NOT DISTINCT FROM c.appraisal_id
    AND d.parcel_id IS NOT DISTINCT FROM c.parcel_id
WHERE flagged AND c.snapshot = (SELECT max(snapshot) FROM appraisals)
