-- Every appraisal with the outcome of all ten rules, whatever the catalog says.
-- uses: looked_up
WITH located AS (
    SELECT *,
        coalesce(CAST(TRY_CAST(text_latitude AS DECIMAL(38, 6)) AS VARCHAR), CAST(read_latitude AS VARCHAR)) || ' '
            || coalesce(CAST(TRY_CAST(text_longitude AS DECIMAL(38, 6)) AS VARCHAR),
                CAST(read_longitude AS VARCHAR)) AS point,
        pow(sin(radians(read_latitude - centre_lat) / 2), 2)
            + cos(radians(read_latitude)) * cos(radians(centre_lat)) * pow(sin(radians(read_longitude - centre_lon) / 2), 2) AS haversine
    FROM looked_up
),
figures AS (
    SELECT *,
        CASE WHEN NOT no_appraisal_id THEN count(*) OVER (PARTITION BY snapshot, appraisal_id) END AS id_rows,
        CASE WHEN point IS NOT NULL THEN count(DISTINCT coalesce(parcel_id, ''))
            OVER (PARTITION BY snapshot, point) END AS parcels_at_point,
        nullif(concat_ws('; ',
            if(no_appraisal_id, 'appraisal_id', NULL), if(no_parcel_id, 'parcel_id', NULL),
                if(no_purpose, 'purpose', NULL),
            if(no_inspection_date, 'inspection_date', NULL), if(no_value_date, 'value_date', NULL),
            if(no_report_date, 'report_date', NULL), if(no_province, 'province', NULL), if(no_canton, 'canton', NULL),
            if(no_district, 'district', NULL), if(no_latitude, 'latitude', NULL), if(no_longitude, 'longitude', NULL),
            if(no_property_type, 'property_type', NULL), if(no_currency, 'currency', NULL),
                if(no_land_area, 'land_area', NULL),
            if(no_land_unit_value, 'land_unit_value', NULL), if(no_built_area, 'built_area', NULL),
            if(no_works_value, 'works_value', NULL), if(no_total_value, 'total_value', NULL),
            if(no_appraiser_id, 'appraiser_id', NULL),
                if(no_built_unit_value AND read_built_area > 0, 'built_unit_value', NULL)
        ), '') AS missing_fields,
        CAST(CAST(read_land_area AS DECIMAL(19, 2)) * read_land_unit_value
            + CAST(read_built_area AS DECIMAL(19, 2)) * read_built_unit_value + read_works_value
                AS DECIMAL(38, 4)) AS computed_total,
        CASE WHEN read_inspection_date IS NULL OR read_value_date IS NULL OR read_report_date IS NULL
            THEN 'NOT_APPLICABLE'
            WHEN read_value_date NOT BETWEEN read_inspection_date AND read_report_date THEN 'OUT_OF_ORDER'
            WHEN read_report_date > close_date THEN 'FUTURE'
            WHEN read_value_date - read_inspection_date > 30 OR read_report_date - read_value_date > 15 THEN 'GAP'
            ELSE 'PASS' END AS date_outcome,
        CASE WHEN haversine IS NOT NULL THEN 12742 * asin(sqrt(least(greatest(haversine, 0), 1))) END AS distance_km,
        CASE WHEN haversine IS NULL THEN 'NOT_APPLICABLE'
            WHEN read_latitude NOT BETWEEN 8 AND 11.3 OR read_longitude NOT BETWEEN -86 AND -82.5 THEN 'OUTSIDE_COUNTRY'
            WHEN distance_km > radius_km THEN 'TOO_FAR' ELSE 'PASS' END AS place_outcome,
        CAST(close_date - INTERVAL 24 MONTH AS DATE) AS oldest_allowed,
        CASE WHEN read_built_area > 0 AND read_land_area > 0
            THEN CAST(read_built_area AS DOUBLE) / CAST(read_land_area AS DOUBLE) END AS footprint
    FROM located
)
SELECT *,
    CASE WHEN id_rows = 1 THEN 'PASS' WHEN id_rows > 1 THEN 'FAIL' ELSE 'NOT_APPLICABLE' END AS r01,
    if(missing_fields IS NULL, 'PASS', 'FAIL') AS r02,
    CASE abs(computed_total - read_total_value) <= CASE currency WHEN 'CRC' THEN 500 WHEN 'USD' THEN 0.5 END
        WHEN true THEN 'PASS' WHEN false THEN 'FAIL' ELSE 'NOT_APPLICABLE' END AS r03,
    CASE WHEN read_built_area IS NULL OR read_built_unit_value IS NULL THEN 'NOT_APPLICABLE'
        WHEN building = 'REQUIRED' THEN if(least(read_built_area, read_built_unit_value) > 0, 'PASS', 'FAIL')
        WHEN building = 'FORBIDDEN' THEN if(greatest(read_built_area, read_built_unit_value) > 0, 'FAIL', 'PASS')
        ELSE 'NOT_APPLICABLE' END AS r04,
    if(date_outcome IN ('PASS', 'NOT_APPLICABLE'), date_outcome, 'FAIL') AS r05,
    if(place_outcome IN ('PASS', 'NOT_APPLICABLE'), place_outcome, 'FAIL') AS r06,
    CASE read_land_unit_value BETWEEN unit_min AND unit_max WHEN true THEN 'PASS' WHEN false THEN 'FAIL'
        ELSE 'NOT_APPLICABLE' END AS r07,
    CASE read_value_date >= oldest_allowed WHEN true THEN 'PASS' WHEN false THEN 'FAIL'
        ELSE 'NOT_APPLICABLE' END AS r08,
    CASE WHEN footprint IS NULL OR coverage_min IS NULL THEN 'NOT_APPLICABLE'
        WHEN read_built_area BETWEEN coverage_min * CAST(read_land_area AS DECIMAL(19, 2))
            AND coverage_max * CAST(read_land_area AS DECIMAL(19, 2)) THEN 'PASS' ELSE 'FAIL' END AS r09,
    CASE WHEN parcels_at_point = 1 THEN 'PASS' WHEN parcels_at_point > 1 THEN 'FAIL' ELSE 'NOT_APPLICABLE' END AS r10
FROM figures
