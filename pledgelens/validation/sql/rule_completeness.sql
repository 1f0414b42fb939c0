-- uses: judged
SELECT snapshot, appraisal_id, parcel_id, r02 AS status, missing_fields FROM judged
