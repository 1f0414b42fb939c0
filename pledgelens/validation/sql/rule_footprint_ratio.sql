-- uses: judged
SELECT snapshot, appraisal_id, parcel_id, r09 AS status, footprint, coverage_min, coverage_max FROM judged
