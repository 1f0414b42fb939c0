-- Tries the months around each value's second anniversary, and takes the first in which it is stale.
-- uses: collateral
WITH dated AS (
    SELECT *, CAST(snapshot || '-01' AS DATE) AS opening, date_diff('month', opening, value_date) + 24 AS around
    FROM collateral WHERE snapshot = (SELECT max(snapshot) FROM appraisals)
),
stale AS (
    SELECT *, list_min([m FOR m IN range(around - 2, around + 3)
        IF value_date < last_day(opening + to_months(CAST(m AS INT))) - INTERVAL 24 MONTH]) AS months_ahead
    FROM dated
)
SELECT CAST(months_ahead AS INT) AS months_ahead, currency, count(*) AS row_count,
    count(*) FILTER (NOT flagged) AS reliable_rows,
    sum(balance) AS balance, sum(balance) FILTER (NOT flagged) AS reliable_balance
FROM stale WHERE value_date >= last_day(opening) - INTERVAL 24 MONTH GROUP BY ALL
