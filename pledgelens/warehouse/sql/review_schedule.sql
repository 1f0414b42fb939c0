-- uses: work_list
WITH months AS (
    SELECT CAST(ceil(priority / (SELECT setting_value FROM run_settings
        WHERE setting_name = 'monthly_capacity')) AS BIGINT) AS month_no,
        count(*) AS cases, count(*) FILTER (level = 'UNRELIABLE') AS unreliable_cases,
        sum(balance) FILTER (level = 'UNRELIABLE' AND currency = 'CRC') AS covered_crc,
        sum(balance) FILTER (level = 'UNRELIABLE' AND currency = 'USD') AS covered_usd,
        sum(ranking_balance) FILTER (level = 'UNRELIABLE') AS covered
    FROM work_list GROUP BY 1
)
SELECT * EXCLUDE (covered), sum(covered) OVER (ORDER BY month_no) / sum(covered) OVER () AS covered_share FROM months
