-- uses: sliced_collateral, outcomes
WITH slices AS (
    SELECT snapshot, snapshot_key, slicer, member, count(*) AS row_count,
        CAST(coalesce(sum(failures), 0) AS BIGINT) AS incidents, count(*) FILTER (flagged) / count(*) AS rate,
        median(age_days) AS median_age_days,
        sum(balance) FILTER (currency = 'CRC') AS balance_crc, sum(balance) FILTER (currency = 'USD') AS balance_usd,
        sum(collateral_value) FILTER (currency = 'CRC') AS collateral_crc,
        sum(collateral_value) FILTER (currency = 'USD') AS collateral_usd,
        sum(unreliable_exposure) FILTER (currency = 'CRC') AS exposure_crc,
        sum(unreliable_exposure) FILTER (currency = 'USD') AS exposure_usd
    FROM sliced_collateral
    LEFT JOIN (SELECT row_no, count(*) AS failures FROM outcomes WHERE active AND status = 'FAIL' GROUP BY row_no)
        USING (row_no)
    GROUP BY ALL
)
SELECT s.snapshot, s.slicer, s.member, s.row_count, s.incidents, s.rate AS flagged_rate, p.rate AS previous_rate,
    100 * (s.rate - p.rate) AS change_points,
    CASE WHEN s.rate < p.rate THEN 'BETTER' WHEN s.rate > p.rate THEN 'WORSE' WHEN s.rate = p.rate THEN 'SAME' END
        AS direction,
    s.median_age_days, s.balance_crc, s.balance_usd, s.collateral_crc, s.collateral_usd, s.exposure_crc, s.exposure_usd
FROM slices s
LEFT JOIN slices p ON p.snapshot_key = s.snapshot_key - 1 AND p.slicer = s.slicer
    AND p.member IS NOT DISTINCT FROM s.member
