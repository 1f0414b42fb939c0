-- uses: read_appraisals
SELECT snapshot, appraisal_id, parcel_id, purpose, read_inspection_date AS inspection_date,
    read_value_date AS value_date,
    read_report_date AS report_date, province, canton, district, read_latitude AS latitude, read_longitude AS longitude,
    property_type, currency, read_land_area AS land_area, read_land_unit_value AS land_unit_value,
    read_built_area AS built_area, read_built_unit_value AS built_unit_value, read_works_value AS works_value,
    read_total_value AS total_value, appraiser_id
FROM read_appraisals
