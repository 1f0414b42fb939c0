-- uses: collateral, work_list
WITH latest AS (FROM collateral WHERE snapshot = (SELECT max(snapshot) FROM appraisals)),
queues AS (
    SELECT 1 AS strategy_no, priority AS place, level, currency, balance, ranking_balance FROM work_list
    UNION ALL
    SELECT strategy_no,
        row_number() OVER (PARTITION BY strategy_no ORDER BY age_days DESC NULLS LAST, appraisal_id, parcel_id,
            level_key DESC),
        level, currency, balance, ranking_balance
    FROM (SELECT 2 AS strategy_no, * FROM latest UNION ALL SELECT 3, * FROM latest WHERE flagged)
),
taken AS (
    SELECT strategy_no, count(place) AS cases, count(*) FILTER (level = 'UNRELIABLE') AS unreliable_cases,
        sum(balance) FILTER (level = 'UNRELIABLE' AND currency = 'CRC') AS covered_crc,
        sum(balance) FILTER (level = 'UNRELIABLE' AND currency = 'USD') AS covered_usd,
        sum(ranking_balance) FILTER (level = 'UNRELIABLE') AS covered_equivalent,
        (SELECT count(*) FROM latest WHERE level = 'UNRELIABLE') AS unreliable_total,
        CAST(covered_equivalent * 10000 AS HUGEINT) AS units
    FROM (VALUES (1), (2), (3)) strategies(strategy_no)
    LEFT JOIN (FROM queues WHERE place <= (SELECT setting_value FROM run_settings
        WHERE setting_name = 'monthly_capacity')) USING (strategy_no)
    GROUP BY strategy_no
),
based AS (
    SELECT *, (SELECT units FROM taken WHERE strategy_no = 2) AS oldest,
        (SELECT units FROM taken WHERE strategy_no = 3) AS oldest_flagged
    FROM taken
)
SELECT * EXCLUDE (units, oldest, oldest_flagged),
    CAST((2000 * unreliable_cases + unreliable_total) // nullif(2 * unreliable_total, 0) * 0.1
        AS DECIMAL(4, 1)) AS reached_pct,
    CAST(CAST((200 * units + oldest) // (2 * oldest) AS DECIMAL(35, 0)) * 0.01 AS DECIMAL(38, 2)) AS times_oldest,
    CAST(CAST((200 * units + oldest_flagged) // (2 * oldest_flagged) AS DECIMAL(35, 0)) * 0.01
        AS DECIMAL(38, 2)) AS times_oldest_flagged
FROM based
