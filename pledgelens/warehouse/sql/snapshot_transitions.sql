-- uses: collateral
WITH ids AS (
    SELECT snapshot, appraisal_id, min(currency) AS currency, bool_or(flagged) AS flagged, sum(balance) AS balance,
        count(*) AS n
    FROM collateral WHERE NOT no_appraisal_id GROUP BY ALL
)
SELECT appraisal_id, coalesce(b.currency, a.currency) AS currency, b.flagged AS flagged_before,
    a.flagged AS flagged_after,
    b.balance AS balance_before, a.balance AS balance_after, coalesce(b.n, 0) AS rows_before,
        coalesce(a.n, 0) AS rows_after,
    CASE WHEN a.flagged THEN if(b.flagged, 'PERSISTENT', 'NEW')
        WHEN a.n IS NULL THEN if(b.flagged, 'EXITED_FAILING', 'EXITED_CLEAN')
        WHEN b.n IS NULL THEN 'ENTERED_CLEAN' ELSE if(b.flagged, 'FIXED', 'CLEAN') END AS category
FROM (FROM ids WHERE snapshot = (SELECT min(snapshot) FROM appraisals)) b
FULL JOIN (FROM ids WHERE snapshot = (SELECT max(snapshot) FROM appraisals)) a USING (appraisal_id)
