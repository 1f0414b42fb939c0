-- uses: extract_incidents
WITH counts AS (
    SELECT snapshot, rule_id, count(*) AS incidents, count(DISTINCT [appraisal_id, parcel_id]) AS affected_appraisals,
        CAST(sum(incidents) OVER (PARTITION BY snapshot) AS BIGINT) AS whole,
        CAST(sum(incidents) OVER by_rank AS BIGINT) AS so_far, CAST(rank() OVER by_rank AS INT) AS rule_rank
    FROM extract_incidents GROUP BY snapshot, rule_id
    WINDOW by_rank AS (PARTITION BY snapshot ORDER BY count(*) DESC, rule_id)
)
SELECT snapshot, rule_id, rule_name, dimension, severity, rule_owner, incidents, affected_appraisals,
    CAST((20000 * incidents + whole) // (2 * whole) * 0.01 AS DECIMAL(5, 2)) AS share_pct,
    CAST((20000 * so_far + whole) // (2 * whole) * 0.01 AS DECIMAL(5, 2)) AS running_pct, rule_rank
FROM counts JOIN rule_catalog USING (rule_id)
