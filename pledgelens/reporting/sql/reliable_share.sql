-- uses: collateral
WITH slices AS (
    SELECT snapshot, if(grouping(zone_name) = 1, 'ALL', 'ZONE') AS grain, zone_name, code AS currency,
        sum(balance) FILTER (currency = code) AS balance,
            sum(balance) FILTER (currency = code AND NOT flagged) AS reliable_balance
    FROM (SELECT *, unnest(['CRC', 'USD']) AS code FROM collateral) GROUP BY snapshot, code, ROLLUP (zone_name)
)
SELECT *, reliable_balance / balance AS reliable_share,
    CASE WHEN 10 * reliable_balance < 8 * balance THEN 'BAD' WHEN 10 * reliable_balance < 9 * balance THEN 'WARNING'
        WHEN reliable_balance > 0 THEN 'GOOD' END AS status
FROM slices
