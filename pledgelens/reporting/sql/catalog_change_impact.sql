-- uses: collateral, outcomes
SELECT snapshot, currency, level AS level_now,
    CASE WHEN blocked THEN 'UNRELIABLE' WHEN doubted THEN 'REVIEW' ELSE 'RELIABLE' END AS level_then,
    count(*) AS row_count, CAST(coalesce(sum(added), 0) AS BIGINT) AS added_incidents, sum(balance) AS balance
FROM collateral
LEFT JOIN (
    SELECT row_no, bool_or(severity = 'BLOCK') AS blocked, bool_or(severity = 'REVIEW') AS doubted,
        count(*) FILTER (NOT active) AS added
    FROM outcomes WHERE status = 'FAIL' GROUP BY row_no
) USING (row_no)
GROUP BY ALL
