-- uses: judged
SELECT snapshot, appraisal_id, parcel_id, r10 AS status, parcels_at_point FROM judged
