-- uses: rule_pareto
SELECT snapshot, rule_id AS top_rule_id, share_pct AS top_rule_pct,
    (SELECT max(running_pct) FROM rule_pareto p WHERE p.snapshot = top.snapshot AND p.rule_rank <= 3) AS top_three_pct
FROM rule_pareto top
WHERE rule_rank = 1
