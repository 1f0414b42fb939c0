-- The incidents without the wording of their evidence.
-- uses: outcomes
SELECT snapshot, appraisal_id, parcel_id, rule_id, severity, field_names FROM outcomes WHERE active AND status = 'FAIL'
