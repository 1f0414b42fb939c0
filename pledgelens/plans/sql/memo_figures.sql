-- The memo's figures without its headline.
-- uses: build_warehouse, dim_snapshot, compare_strategies, rule_pareto, exposure_by_reliability, transition_kpis, backlog_kpis
WITH pareto AS (FROM rule_pareto WHERE snapshot = (SELECT max(snapshot) FROM appraisals)),
reliable AS (FROM exposure_by_reliability
    WHERE snapshot = (SELECT max(snapshot) FROM appraisals) AND level = 'RELIABLE')
SELECT (SELECT max(snapshot) FROM dim_snapshot) AS latest_snapshot,
    (SELECT snapshot FROM dim_snapshot ORDER BY ordinal DESC LIMIT 1 OFFSET 1) AS previous_snapshot,
    (SELECT count(*) FROM build_warehouse) AS checks,
    (SELECT count(*) FROM build_warehouse WHERE verdict = 'FAILED') AS failed_checks,
    (SELECT bool_and(published) FROM build_warehouse) AND (SELECT count(*) FROM dim_snapshot) > 1 AS releasable,
    (SELECT max(reached_pct) FROM compare_strategies) AS best_reached_pct,
    (SELECT max(times_oldest) FROM compare_strategies) AS best_multiple,
    (SELECT rule_id FROM pareto WHERE rule_rank = 1) AS top_rule_id,
    (SELECT share_pct FROM pareto WHERE rule_rank = 1) AS top_rule_pct,
    (SELECT running_pct FROM pareto WHERE rule_rank <= 3 ORDER BY rule_rank DESC LIMIT 1) AS top_three_pct,
    coalesce((SELECT balance_pct FROM reliable WHERE currency = 'CRC'), 0.00) AS reliable_pct_crc,
    coalesce((SELECT balance_pct FROM reliable WHERE currency = 'USD'), 0.00) AS reliable_pct_usd,
    (SELECT persistence FROM transition_kpis) AS persistence,
    (SELECT scheduled FROM backlog_kpis) AS scheduled
