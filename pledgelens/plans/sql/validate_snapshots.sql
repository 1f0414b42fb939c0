-- uses: graded
WITH switches AS (SELECT coalesce(list(rule_id), []) AS active FROM rule_catalog WHERE active)
SELECT snapshot, appraisal_id, parcel_id, purpose, inspection_date, value_date, report_date, province, canton, district,
    latitude,
    longitude, property_type, currency, land_area, land_unit_value, built_area, built_unit_value, works_value,
        total_value, appraiser_id,
    n_block, n_review, level,
    if('R01' IN active, r01, NULL) AS r01, if('R02' IN active, r02, NULL) AS r02, if('R03' IN active, r03, NULL) AS r03,
    if('R04' IN active, r04, NULL) AS r04, if('R05' IN active, r05, NULL) AS r05, if('R06' IN active, r06, NULL) AS r06,
    if('R07' IN active, r07, NULL) AS r07, if('R08' IN active, r08, NULL) AS r08, if('R09' IN active, r09, NULL) AS r09,
    if('R10' IN active, r10, NULL) AS r10
FROM (SELECT *, (FROM switches) AS active FROM graded)
