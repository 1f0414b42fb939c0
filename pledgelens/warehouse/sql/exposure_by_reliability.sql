-- uses: collateral
WITH levels AS (
    SELECT snapshot, currency, level, next_action, count(*) AS row_count, count(balance) AS with_loan,
        sum(collateral_value) AS collateral_value, sum(balance) AS balance,
        CAST(CAST((CAST(sum(ltv) * 20000 AS HUGEINT) + count(ltv)) // (2 * count(ltv)) AS DECIMAL(30, 0)) * 0.0001
            AS DECIMAL(24, 4)) AS mean_ltv,
        CAST(round(median(age_days)) AS INT) AS median_age_days
    FROM collateral GROUP BY snapshot, currency, level, next_action
),
cents AS (SELECT *, CAST(balance * 100 AS HUGEINT) AS part, sum(part) OVER (PARTITION BY snapshot, currency) AS whole
    FROM levels)
SELECT * EXCLUDE (part, whole),
    CAST(CAST((20000 * part + whole) // (2 * whole) AS INT) * 0.01 AS DECIMAL(5, 2)) AS balance_pct FROM cents
