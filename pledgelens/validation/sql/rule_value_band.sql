-- uses: judged
SELECT snapshot, appraisal_id, parcel_id, r07 AS status, zone_name, read_land_unit_value AS land_unit_value, unit_min,
    unit_max
FROM judged
