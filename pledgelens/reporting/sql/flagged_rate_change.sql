-- uses: collateral
WITH rates AS (
    SELECT snapshot, snapshot_key, if(grouping(zone_name) = 1, 'ALL', 'ZONE') AS grain, zone_name,
        count(*) FILTER (flagged) / count(*) AS rate
    FROM collateral GROUP BY snapshot, snapshot_key, ROLLUP (zone_name)
)
SELECT r.snapshot, r.grain, r.zone_name, r.rate AS flagged_rate, p.rate AS previous_rate,
    100 * (r.rate - p.rate) AS change_points,
    (p.rate - r.rate) / nullif(p.rate, 0) AS relative_reduction,
        ['BETTER', 'SAME', 'WORSE'][2 + sign(r.rate - p.rate)] AS direction
FROM rates r
LEFT JOIN rates p ON p.snapshot_key = r.snapshot_key - 1 AND p.grain = r.grain
    AND p.zone_name IS NOT DISTINCT FROM r.zone_name
