-- uses: read_appraisals
WITH days AS (
    SELECT CAST(unnest(generate_series(least(min(read_inspection_date), min(read_value_date)),
        greatest(max(read_report_date), max(read_value_date)), INTERVAL 1 DAY)) AS DATE) AS day
    FROM read_appraisals
)
SELECT CAST(strftime(day, '%Y%m%d') AS INT) AS date_key, day AS calendar_date, CAST(year(day) AS INT) AS year_no,
    CAST(month(day) AS INT) AS month_no, CAST(quarter(day) AS INT) AS quarter_no,
    strftime(day, '%Y-%m') AS year_month, strftime(day, '%b %Y') AS month_label
FROM days
UNION ALL SELECT -1, NULL, NULL, NULL, NULL, 'UNKNOWN', 'UNKNOWN'
