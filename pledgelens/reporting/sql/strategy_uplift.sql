-- The uplift without its headline.
-- uses: compare_strategies
SELECT max(reached_pct) AS best_reached_pct, max(times_oldest) AS best_multiple FROM compare_strategies
