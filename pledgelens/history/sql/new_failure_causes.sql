-- uses: graded, extract_incidents, dim_snapshot
WITH ids AS (
    SELECT snapshot, ordinal, appraisal_id, count(*) AS n, bool_or(level != 'RELIABLE') AS flagged,
        any_value([parcel_id, purpose, inspection_date, value_date, report_date, province, canton, district, latitude,
            longitude,
            property_type, currency, land_area, land_unit_value, built_area, built_unit_value, works_value, total_value,
                appraiser_id]) AS fields
    FROM graded JOIN dim_snapshot USING (snapshot) WHERE NOT no_appraisal_id GROUP BY ALL
)
SELECT a.snapshot, a.appraisal_id,
    CASE WHEN b.n IS NULL THEN 'ENTERED' WHEN a.n + b.n > 2 THEN 'SHARED_ID'
        WHEN a.fields IS NOT DISTINCT FROM b.fields THEN 'UNTOUCHED' ELSE 'EDITED' END AS cause,
    (SELECT string_agg(DISTINCT rule_id, ', ' ORDER BY rule_id) FROM extract_incidents i
        WHERE i.snapshot = a.snapshot AND i.appraisal_id = a.appraisal_id) AS failed_rules
FROM ids a LEFT JOIN ids b ON b.appraisal_id = a.appraisal_id AND b.ordinal = a.ordinal - 1
WHERE a.ordinal > 1 AND a.flagged AND b.flagged IS NOT TRUE
