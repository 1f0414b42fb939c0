-- uses: judged
SELECT snapshot, appraisal_id, parcel_id, r01 AS status, id_rows FROM judged
