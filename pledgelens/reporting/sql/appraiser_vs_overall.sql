-- uses: collateral
SELECT snapshot, zone_name, appraiser_id, count(*) AS row_count, avg(CAST(flagged AS INT)) AS flagged_rate,
    any_value(overall) AS overall_rate
FROM (SELECT *, avg(CAST(flagged AS INT)) OVER (PARTITION BY snapshot, zone_name) AS overall FROM collateral)
GROUP BY ALL
