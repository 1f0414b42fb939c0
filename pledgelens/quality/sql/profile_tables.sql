WITH cells AS (
    SELECT 'appraisals' AS table_name, *
    FROM appraisals UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (snapshot))))
    UNION ALL
    SELECT 'loans', * FROM loans UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (snapshot))))
),
marked AS (
    SELECT *, regexp_full_match(coalesce(value, ''),
        '[\t-\r\x{85}\p{Z}]*(N/A|n/a|NA|null|NULL|-)?[\t-\r\x{85}\p{Z}]*') AS absent FROM cells
)
SELECT table_name, snapshot, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(*) FILTER (absent) AS absent_count, count(DISTINCT value) FILTER (NOT absent) AS distinct_count
FROM marked GROUP BY ALL
