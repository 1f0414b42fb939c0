-- uses: collateral, monthly_lists
WITH standing AS (
    SELECT c.snapshot_key, c.appraisal_id, min(l.priority) AS best
    FROM collateral c LEFT JOIN monthly_lists l USING (row_no) WHERE NOT c.no_appraisal_id GROUP BY ALL
)
SELECT l.snapshot, priority, scheduled, l.appraisal_id, parcel_id, level, currency, balance,
    CASE WHEN no_appraisal_id THEN 'UNTRACEABLE' WHEN s.appraisal_id IS NULL THEN 'EXITED'
        WHEN best IS NULL THEN 'FIXED' ELSE 'PERSISTENT' END AS outcome,
    best AS next_priority
FROM monthly_lists l
LEFT JOIN standing s ON s.snapshot_key = l.snapshot_key + 1 AND s.appraisal_id = l.appraisal_id
WHERE l.snapshot < (SELECT max(snapshot) FROM appraisals)
