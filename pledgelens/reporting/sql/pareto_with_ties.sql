-- uses: collateral, outcomes
WITH counts AS (
    SELECT o.snapshot, zone_name, rule_id, count(*) AS incidents, count(DISTINCT [o.appraisal_id]) AS affected_ids
    FROM outcomes o JOIN collateral USING (row_no) WHERE active AND status = 'FAIL' GROUP BY ALL
)
SELECT c.*, c.incidents / sum(o.incidents) AS incident_share,
    sum(o.incidents) FILTER (o.incidents >= c.incidents) / sum(o.incidents) AS running_share
FROM counts c JOIN counts o ON o.snapshot = c.snapshot AND o.zone_name IS NOT DISTINCT FROM c.zone_name
GROUP BY c.snapshot, c.zone_name, c.rule_id, c.incidents, c.affected_ids
