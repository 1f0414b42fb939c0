-- Every loan with its absence flags, and its balance and date as read.
WITH stripped AS (
    SELECT *,
        regexp_replace(COLUMNS(['appraisal_id', 'balance', 'disbursed_on']),
            '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS "bare_\0"
    FROM loans
)
SELECT *,
    coalesce(COLUMNS('^bare_(.*)$'), '') IN ('', 'N/A', 'n/a', 'NA', 'null', 'NULL', '-') AS "no_\1",
    TRY_CAST(regexp_extract(bare_balance, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
        AS DECIMAL(18, 2)) AS read_balance,
    CASE WHEN bare_disbursed_on >= '0001'
        THEN TRY_CAST(regexp_extract(bare_disbursed_on,
            '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') AS DATE) END AS read_disbursed_on
FROM stripped
