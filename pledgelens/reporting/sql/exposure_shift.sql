-- uses: exposure_by_reliability, dim_snapshot
WITH pair AS (SELECT lag(snapshot) OVER (ORDER BY ordinal) AS previous_snapshot, snapshot AS latest_snapshot
    FROM dim_snapshot ORDER BY ordinal DESC LIMIT 1)
SELECT currency, wanted AS level, previous_snapshot, latest_snapshot,
    coalesce(max(balance_pct) FILTER (level = wanted AND snapshot = previous_snapshot), 0.00) AS previous_pct,
    coalesce(max(balance_pct) FILTER (level = wanted AND snapshot = latest_snapshot), 0.00) AS latest_pct,
    CAST(latest_pct - previous_pct AS DECIMAL(5, 2)) AS shift_points
FROM (SELECT *, unnest(['RELIABLE', 'REVIEW', 'UNRELIABLE']) AS wanted FROM exposure_by_reliability)
JOIN pair ON snapshot >= previous_snapshot
GROUP BY currency, wanted, previous_snapshot, latest_snapshot
