-- uses: outcomes, read_appraisals, dim_snapshot
WITH months AS (
    SELECT o.appraisal_id, rule_id, ordinal, s.snapshot, bool_or(status = 'FAIL') AS fails,
        bool_or(status = 'PASS') AS passes
    FROM outcomes o JOIN read_appraisals USING (row_no) JOIN dim_snapshot s ON s.snapshot = o.snapshot
    WHERE active AND NOT no_appraisal_id GROUP BY ALL
),
spells AS (
    SELECT appraisal_id, rule_id, min(snapshot) AS first_snapshot, max(snapshot) AS last_snapshot, count(*) AS n,
        max(ordinal) + 1 AS ordinal
    FROM (SELECT *, count(*) OVER (PARTITION BY appraisal_id, rule_id ORDER BY ordinal) - ordinal AS island FROM months
        WHERE fails)
    GROUP BY appraisal_id, rule_id, island
)
SELECT appraisal_id, rule_id, first_snapshot, last_snapshot, CAST(n AS INT) AS spell_length,
    CASE WHEN last_snapshot = (SELECT max(snapshot) FROM appraisals) THEN 'OPEN' WHEN passes THEN 'FIXED'
        WHEN NOT passes THEN 'UNCHECKED' ELSE 'EXITED' END AS outcome
FROM spells LEFT JOIN months USING (appraisal_id, rule_id, ordinal)
