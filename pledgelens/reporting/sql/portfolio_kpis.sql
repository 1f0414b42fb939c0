-- uses: collateral
SELECT snapshot, ['ZONE_TYPE', 'ZONE', 'TYPE', 'ALL'][1 + grouping(zone_name, property_type)] AS grain, zone_name,
    property_type,
    count(*) AS row_count, count(balance) AS with_loan, count(*) FILTER (level = 'UNRELIABLE') AS unreliable,
    count(*) FILTER (level != 'RELIABLE') AS flagged, avg(CAST(level != 'RELIABLE' AS INT)) AS flagged_rate,
        median(age_days) AS median_age_days
FROM collateral GROUP BY snapshot, CUBE (zone_name, property_type)
