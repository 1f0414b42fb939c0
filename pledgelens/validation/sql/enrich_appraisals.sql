-- uses: looked_up
SELECT snapshot, appraisal_id, parcel_id, zone_name, centre_lat, centre_lon, radius_km, building, coverage_min,
    coverage_max,
    unit_min, unit_max
FROM looked_up
