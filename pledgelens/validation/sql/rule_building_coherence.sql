-- uses: judged
SELECT snapshot, appraisal_id, parcel_id, r04 AS status, building, read_built_area AS built_area,
    read_built_unit_value AS built_unit_value
FROM judged
