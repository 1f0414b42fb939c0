-- uses: collateral, snapshot_transitions
WITH parcels AS (
    SELECT bool_or(flagged) FILTER (snapshot = (SELECT min(snapshot) FROM appraisals)) AS b,
        bool_or(flagged) FILTER (snapshot = (SELECT max(snapshot) FROM appraisals)) AS a
    FROM collateral WHERE NOT no_parcel_id GROUP BY parcel_id
),
categories AS (
    SELECT CASE WHEN a THEN if(b, 'PERSISTENT', 'NEW') WHEN a IS NULL THEN if(b, 'EXITED_FAILING', 'EXITED_CLEAN')
        WHEN b IS NULL THEN 'ENTERED_CLEAN' ELSE if(b, 'FIXED', 'CLEAN') END AS category
    FROM parcels WHERE coalesce(a, b) IS NOT NULL
)
SELECT category, count(*) FILTER (identity = 'id') AS by_id, count(*) FILTER (identity = 'parcel') AS by_parcel,
    by_id - by_parcel AS gap
FROM unnest(['CLEAN', 'FIXED', 'PERSISTENT', 'NEW', 'ENTERED_CLEAN', 'EXITED_FAILING', 'EXITED_CLEAN']) names(category)
LEFT JOIN (SELECT category, 'id' AS identity FROM snapshot_transitions UNION ALL SELECT category, 'parcel'
    FROM categories) USING (category)
GROUP BY category
