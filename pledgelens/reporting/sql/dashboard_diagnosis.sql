-- uses: collateral, sliced_collateral, outcomes
WITH rules AS (
    SELECT s.snapshot, slicer, member, rule_id, count(*) AS n
    FROM sliced_collateral s JOIN outcomes USING (row_no) WHERE active AND status = 'FAIL' GROUP BY ALL
), slices AS (
    SELECT snapshot, slicer, member, avg(CAST(flagged AS INT)) AS rate FROM sliced_collateral GROUP BY ALL
), months AS (
    SELECT snapshot, avg(CAST(flagged AS INT)) AS rate FROM collateral GROUP BY ALL
)
SELECT r.snapshot, r.slicer, r.member, 'RULE' AS chart, r.rule_id AS item, r.n AS row_count,
    r.n / sum(o.n) AS item_rate, sum(o.n) FILTER (o.n >= r.n) / sum(o.n) AS line_rate
FROM rules r JOIN rules o ON o.snapshot = r.snapshot AND o.slicer = r.slicer AND o.member IS NOT DISTINCT FROM r.member
GROUP BY r.snapshot, r.slicer, r.member, r.rule_id, r.n
UNION ALL
SELECT c.snapshot, c.slicer, c.member, 'APPRAISER', appraiser_id, count(*), avg(CAST(flagged AS INT)),
    any_value(if(c.slicer = 'APPRAISER', m.rate, s.rate))
FROM sliced_collateral c
JOIN slices s ON s.snapshot = c.snapshot AND s.slicer = c.slicer AND s.member IS NOT DISTINCT FROM c.member
JOIN months m ON m.snapshot = c.snapshot
GROUP BY c.snapshot, c.slicer, c.member, appraiser_id
