-- uses: collateral
SELECT snapshot, appraiser_id, appraiser_active AS active, count(*) AS row_count,
    count(*) FILTER (level != 'RELIABLE') AS flagged,
    count(*) FILTER (level = 'UNRELIABLE') AS unreliable,
    CAST((20000 * count(*) FILTER (level != 'RELIABLE') + count(*)) // (2 * count(*)) * 0.01
        AS DECIMAL(5, 2)) AS flagged_pct,
    sum(unreliable_exposure) FILTER (currency = 'CRC') AS exposure_crc,
        sum(unreliable_exposure) FILTER (currency = 'USD') AS exposure_usd
FROM collateral GROUP BY ALL
