-- One row per appraisal and catalog rule, active or not.
-- uses: judged
SELECT j.row_no, j.snapshot, j.appraisal_id, j.parcel_id, c.rule_id, c.severity, coalesce(c.active, false) AS active,
    j.status,
    CASE c.rule_id WHEN 'R01' THEN 'appraisal_id' WHEN 'R02' THEN j.missing_fields WHEN 'R03' THEN 'total_value'
        WHEN 'R04' THEN 'built_area' WHEN 'R05' THEN 'inspection_date; value_date; report_date'
        WHEN 'R07' THEN 'land_unit_value' WHEN 'R08' THEN 'value_date' WHEN 'R09' THEN 'built_area'
        ELSE 'latitude; longitude' END AS field_names
FROM (SELECT row_no, snapshot, appraisal_id, parcel_id, missing_fields, r01, r02, r03, r04, r05, r06, r07, r08, r09, r10
    FROM judged)
    UNPIVOT (status FOR rule IN (r01, r02, r03, r04, r05, r06, r07, r08, r09, r10)) j
JOIN rule_catalog c ON c.rule_id = upper(j.rule)
