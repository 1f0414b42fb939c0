-- Every appraisal with a row number, its fields' absence flags, and its dates and numbers as read.
WITH stripped AS (
    SELECT *,
        regexp_replace(COLUMNS(* EXCLUDE (snapshot)), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS "bare_\0"
    FROM appraisals
),
readable AS (
    SELECT *,
        coalesce(COLUMNS('^bare_(.*)$'), '') IN ('', 'N/A', 'n/a', 'NA', 'null', 'NULL', '-') AS "no_\1",
        regexp_extract(COLUMNS('^bare_(.*_date)$'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') AS "text_\1",
        regexp_extract(COLUMNS('^bare_(.*tude|.*_area|.*_value)$'),
            '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS "text_\1"
    FROM stripped
)
SELECT *,
    row_number() OVER () AS row_no,
    last_day(CAST(snapshot || '-01' AS DATE)) AS close_date,
    CASE WHEN COLUMNS('^text_(.*_date)$') >= '0001' THEN TRY_CAST(COLUMNS('^text_(.*_date)$') AS DATE) END AS "read_\1",
    CASE WHEN isfinite(TRY_CAST(COLUMNS('^text_(.*tude)$') AS DOUBLE))
        THEN TRY_CAST(COLUMNS('^text_(.*tude)$') AS DOUBLE) END AS "read_\1",
    TRY_CAST(COLUMNS('^text_(.*_area)$') AS DECIMAL(14, 2)) AS "read_\1",
    TRY_CAST(COLUMNS('^text_(.*_unit_value)$') AS DECIMAL(16, 2)) AS "read_\1",
    TRY_CAST(COLUMNS('^text_(works_value|total_value)$') AS DECIMAL(18, 2)) AS "read_\1"
FROM readable
