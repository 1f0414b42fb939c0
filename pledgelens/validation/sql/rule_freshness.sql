-- uses: judged
SELECT snapshot, appraisal_id, parcel_id, r08 AS status, read_value_date AS value_date, oldest_allowed FROM judged
