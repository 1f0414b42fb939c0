-- uses: collateral
SELECT snapshot, zone_name, province, canton, currency, count(*) AS row_count,
    count(*) FILTER (level = 'UNRELIABLE') AS unreliable,
    CAST((20000 * count(*) FILTER (flagged) + count(*)) // (2 * count(*)) * 0.01 AS DECIMAL(5, 2)) AS flagged_pct,
    sum(balance) AS balance, sum(unreliable_exposure) AS unreliable_exposure
FROM collateral GROUP BY ALL
