-- uses: collateral
SELECT snapshot, level, CASE WHEN ltv IS NOT NULL THEN CAST(least(floor(ltv * 10), 10) AS INT) END AS ltv_band,
    count(*) AS row_count, avg(ltv) AS mean_ltv, sum(ranking_balance) AS ranking_equivalent
FROM collateral WHERE has_loan GROUP BY ALL
