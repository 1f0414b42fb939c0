-- uses: appraiser_quality
SELECT snapshot, count(*) FILTER (listed) AS appraiser_count, count(*) FILTER (listed AND NOT active) AS inactive_count,
    min(flagged_pct) FILTER (listed) AS lowest_pct, max(flagged_pct) FILTER (listed) AS highest_pct,
    coalesce(max(row_count) FILTER (NOT listed), 0) AS unknown_rows
FROM (SELECT *, appraiser_id != 'UNKNOWN' AS listed FROM appraiser_quality) GROUP BY snapshot
