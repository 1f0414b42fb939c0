-- uses: judged
WITH latest AS (FROM judged WHERE snapshot = (SELECT max(snapshot) FROM appraisals)),
missing AS (
    SELECT zone_name, property_type, currency, count(*) AS row_count FROM latest
    WHERE r07 = 'NOT_APPLICABLE' AND read_land_unit_value IS NOT NULL AND zone_name IS NOT NULL AND has_type
        AND currency IN ('CRC', 'USD')
    GROUP BY ALL
)
SELECT zone_name, property_type, currency, row_count, b.currency IS NOT NULL AS has_draft,
    CAST(rank() OVER by_rank AS INT) AS band_rank,
    ((SELECT count(*) FROM latest WHERE r07 != 'NOT_APPLICABLE') + sum(row_count) OVER by_rank) / (SELECT count(*)
        FROM latest) AS coverage_after
FROM missing LEFT JOIN value_bands b USING (zone_name, property_type, currency)
WINDOW by_rank AS (ORDER BY row_count DESC, zone_name, property_type, currency)
