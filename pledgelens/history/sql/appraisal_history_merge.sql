-- uses: read_appraisals, dim_snapshot
WITH alone AS (
    SELECT snapshot, ordinal, appraisal_id,
        [parcel_id, purpose, inspection_date, value_date, report_date, province, canton, district, latitude, longitude,
            property_type, currency, land_area, land_unit_value, built_area, built_unit_value, works_value, total_value,
                appraiser_id] AS fields
    FROM read_appraisals JOIN dim_snapshot USING (snapshot)
    WHERE NOT no_appraisal_id QUALIFY count(*) OVER (PARTITION BY snapshot, appraisal_id) = 1
),
runs AS (
    SELECT appraisal_id, fields, min(snapshot) AS first_snapshot, max(snapshot) AS last_snapshot
    FROM (SELECT *, ordinal - count(*) OVER (PARTITION BY appraisal_id, fields ORDER BY ordinal) AS island FROM alone)
    GROUP BY appraisal_id, fields, island
),
versions AS (
    SELECT *, CAST(rank() OVER timeline AS INT) AS version_no, lag(fields) OVER timeline AS earlier,
        ['parcel_id', 'purpose', 'inspection_date', 'value_date', 'report_date', 'province', 'canton', 'district',
            'latitude', 'longitude',
            'property_type', 'currency', 'land_area', 'land_unit_value', 'built_area', 'built_unit_value',
                'works_value', 'total_value',
            'appraiser_id'] AS names
    FROM runs WINDOW timeline AS (PARTITION BY appraisal_id ORDER BY first_snapshot)
)
SELECT appraisal_id, version_no, first_snapshot, last_snapshot,
    last_snapshot = (SELECT max(snapshot) FROM appraisals) AS is_current,
    fields[1] AS parcel_id, fields[4] AS value_date, fields[18] AS total_value,
    CASE WHEN version_no > 1
        THEN coalesce(array_to_string([names[i] FOR i IN range(1, 20) IF fields[i] IS DISTINCT FROM earlier[i]], '; '),
            '') END AS changed_fields
FROM versions
