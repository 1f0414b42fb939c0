-- uses: collateral, outcomes, rule_coverage
SELECT c.snapshot, zone_name, count(*) AS row_count,
    sum(collateral_value) FILTER (currency = 'CRC') AS collateral_crc,
        sum(collateral_value) FILTER (currency = 'USD') AS collateral_usd,
    CAST(sum(n_block) AS BIGINT) AS incidents,
    (SELECT sum(passed + failed) / sum(row_count) FROM rule_coverage r
        WHERE r.snapshot = c.snapshot AND severity = 'BLOCK') AS evaluated_share
FROM collateral c WHERE building = 'REQUIRED' GROUP BY c.snapshot, zone_name
