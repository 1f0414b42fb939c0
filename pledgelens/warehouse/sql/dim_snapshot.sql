SELECT CAST(rank() OVER (ORDER BY snapshot) AS INT) AS snapshot_key, snapshot,
    last_day(CAST(snapshot || '-01' AS DATE)) AS close_date, strftime(close_date, '%B %Y') AS label,
        snapshot_key AS ordinal
FROM (SELECT DISTINCT snapshot FROM appraisals)
