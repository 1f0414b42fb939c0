-- uses: judged
SELECT snapshot, appraisal_id, parcel_id, r03 AS status, read_total_value AS declared_total, computed_total FROM judged
