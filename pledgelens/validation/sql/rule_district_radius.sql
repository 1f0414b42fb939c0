-- uses: judged
SELECT snapshot, appraisal_id, parcel_id, r06 AS status, nullif(place_outcome, r06) AS reason, distance_km, radius_km
FROM judged
