-- uses: read_appraisals
SELECT * FROM (
    SELECT snapshot, appraisal_id, parcel_id, unnest([
        {column_name: 'latitude', raw_value: latitude, violation:
            CASE WHEN read_latitude IS NULL THEN 'MISSING' WHEN read_latitude < 8 THEN 'LOW' WHEN read_latitude > 11.3
                THEN 'HIGH' END},
        {column_name: 'longitude', raw_value: longitude, violation:
            CASE WHEN read_longitude IS NULL THEN 'MISSING' WHEN read_longitude < -86 THEN 'LOW'
                WHEN read_longitude > -82.5 THEN 'HIGH' END},
        {column_name: 'land_area', raw_value: land_area, violation:
            CASE WHEN read_land_area < 30 THEN 'LOW' WHEN read_land_area > 500000 THEN 'HIGH' END},
        {column_name: 'total_value', raw_value: total_value, violation: CASE WHEN read_total_value <= 0 THEN 'LOW' END}
    ], recursive := true)
    FROM read_appraisals
) WHERE violation IS NOT NULL
