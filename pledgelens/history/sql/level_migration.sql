-- uses: collateral, dim_snapshot
WITH ids AS (
    SELECT snapshot_key, appraisal_id, arg_max(level, level_key) AS level,
        sum(balance) FILTER (currency = 'CRC') AS crc, sum(balance) FILTER (currency = 'USD') AS usd
    FROM collateral WHERE NOT no_appraisal_id GROUP BY ALL
)
SELECT snapshot, coalesce(b.level, 'MISSING') AS level_before, coalesce(a.level, 'MISSING') AS level_after,
    count(*) AS ids,
    sum(if(a.level IS NULL, b.crc, a.crc)) AS balance_crc, sum(if(a.level IS NULL, b.usd, a.usd)) AS balance_usd
FROM (SELECT * REPLACE (snapshot_key + 1 AS snapshot_key) FROM ids) b
FULL JOIN ids a USING (snapshot_key, appraisal_id)
JOIN dim_snapshot USING (snapshot_key)
WHERE ordinal > 1 GROUP BY ALL
