-- uses: monthly_lists
WITH owned AS (
    SELECT DISTINCT w.*, rule_owner FROM monthly_lists w JOIN rule_catalog ON contains(own_rules, rule_id)
    WHERE snapshot = (SELECT max(snapshot) FROM appraisals)
)
SELECT rule_owner, count(*) AS cases, count(*) FILTER (sharers > 1) AS joint_cases,
    count(*) FILTER (scheduled) AS scheduled_cases, count(*) FILTER (level = 'UNRELIABLE') AS unreliable_cases,
    sum(balance) FILTER (level = 'UNRELIABLE' AND currency = 'CRC') AS exposure_crc,
    sum(balance) FILTER (level = 'UNRELIABLE' AND currency = 'USD') AS exposure_usd,
    min(priority) AS first_priority
FROM (SELECT *, count(*) OVER (PARTITION BY priority) AS sharers FROM owned)
GROUP BY rule_owner
