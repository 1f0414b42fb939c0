-- The lookup checks without their names.
WITH zones AS (SELECT unnest(['METRO_CORE', 'METRO_RING', 'MID_CITY', 'RURAL', 'COAST']) AS zone_name),
counts(check_no, table_name, offending) AS (
    SELECT 1, 'districts', count(*)
    FROM (FROM districts QUALIFY count(*) OVER (PARTITION BY province, canton, district) > 1)
    UNION ALL SELECT 2, 'districts', count(*) FROM districts ANTI JOIN zones USING (zone_name)
    UNION ALL SELECT 3, 'districts', count(*) FROM districts
        WHERE (centre_lat BETWEEN 8 AND 11.3 AND centre_lon BETWEEN -86 AND -82.5) IS NOT TRUE
    UNION ALL SELECT 4, 'districts', count(*) FROM districts WHERE NOT radius_km > 0
    UNION ALL SELECT 5, 'property_types', count(*)
    FROM (FROM property_types QUALIFY count(*) OVER (PARTITION BY property_type) > 1)
    UNION ALL SELECT 6, 'property_types', count(*) FROM property_types
    WHERE (building IN ('REQUIRED', 'FORBIDDEN', 'OPTIONAL')) IS NOT TRUE
    UNION ALL SELECT 7, 'property_types', count(*) FROM property_types WHERE NOT coverage_min <= coverage_max
    UNION ALL SELECT 8, 'value_bands', count(*)
    FROM (FROM value_bands QUALIFY count(*) OVER (PARTITION BY zone_name, property_type, currency) > 1)
    UNION ALL SELECT 9, 'value_bands', count(*) FROM value_bands ANTI JOIN zones USING (zone_name)
    UNION ALL SELECT 10, 'value_bands', count(*) FROM value_bands WHERE (currency IN ('CRC', 'USD')) IS NOT TRUE
    UNION ALL SELECT 11, 'value_bands', count(*) FROM value_bands ANTI JOIN property_types USING (property_type)
    UNION ALL SELECT 12, 'value_bands', count(*) FROM value_bands WHERE NOT unit_min < unit_max
    UNION ALL SELECT 13, 'appraisers', count(*)
    FROM (FROM appraisers QUALIFY count(*) OVER (PARTITION BY appraiser_id) > 1)
    UNION ALL SELECT 14, 'appraisers', count(*) FROM appraisers
    WHERE regexp_full_match(appraiser_id, 'PER-\d{3}') IS NOT TRUE
    UNION ALL SELECT 15, 'rule_catalog', count(*)
    FROM (FROM rule_catalog QUALIFY count(*) OVER (PARTITION BY rule_id) > 1)
    UNION ALL SELECT 16, 'rule_catalog', count(*) FROM rule_catalog WHERE (severity IN ('BLOCK', 'REVIEW')) IS NOT TRUE
    UNION ALL SELECT 17, 'rule_catalog', count(*) FROM rule_catalog
    WHERE NOT active AND (inactive_reason != '') IS NOT TRUE
    UNION ALL SELECT 18, 'districts', count(*) FROM districts WHERE NOT verified
    UNION ALL SELECT 19, 'value_bands', count(*) FROM value_bands WHERE unit_min IS NULL
)
SELECT *, CASE WHEN offending = 0 THEN 'OK' WHEN check_no >= 18 THEN 'WARNING' ELSE 'ERROR' END AS verdict FROM counts
