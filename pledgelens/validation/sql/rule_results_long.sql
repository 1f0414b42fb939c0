-- uses: outcomes
SELECT snapshot, appraisal_id, parcel_id, rule_id, status FROM outcomes WHERE active
