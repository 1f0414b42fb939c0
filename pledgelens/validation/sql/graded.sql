-- Every appraisal with its counters and level under the active rules.
-- uses: judged, outcomes
SELECT j.*,
    CAST(coalesce(f.blocks, 0) AS INT) AS n_block,
    CAST(coalesce(f.reviews, 0) AS INT) AS n_review,
    CASE WHEN f.blocks > 0 THEN 'UNRELIABLE' WHEN f.reviews > 0 THEN 'REVIEW' ELSE 'RELIABLE' END AS level
FROM judged j
LEFT JOIN (
    SELECT row_no, count(*) FILTER (severity = 'BLOCK') AS blocks, count(*) FILTER (severity = 'REVIEW') AS reviews
    FROM outcomes WHERE active AND status = 'FAIL' GROUP BY row_no
) f USING (row_no)
