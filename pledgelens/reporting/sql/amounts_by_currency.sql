-- uses: collateral
SELECT snapshot, CAST(year(value_date) AS INT) AS value_year, property_type,
    sum(balance) FILTER (currency = 'CRC') AS balance_crc, sum(balance) FILTER (currency = 'USD') AS balance_usd,
    sum(collateral_value) FILTER (currency = 'CRC') AS collateral_crc,
        sum(collateral_value) FILTER (currency = 'USD') AS collateral_usd,
    sum(unreliable_exposure) FILTER (currency = 'CRC') AS exposure_crc,
        sum(unreliable_exposure) FILTER (currency = 'USD') AS exposure_usd,
    sum(ranking_balance) AS ranking_equivalent
FROM collateral GROUP BY ALL
