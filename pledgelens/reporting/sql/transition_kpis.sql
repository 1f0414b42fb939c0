-- uses: snapshot_transitions
SELECT count(*) AS ids, count(*) FILTER (category = 'CLEAN') AS n_clean,
    count(*) FILTER (category = 'FIXED') AS n_fixed,
    count(*) FILTER (category = 'PERSISTENT') AS n_persistent, count(*) FILTER (category = 'NEW') AS n_new,
    count(*) FILTER (category = 'ENTERED_CLEAN') AS n_entered_clean,
        count(*) FILTER (category = 'EXITED_FAILING') AS n_exited_failing,
    count(*) FILTER (category = 'EXITED_CLEAN') AS n_exited_clean,
    count(*) FILTER (rows_before = 0) AS entries, count(*) FILTER (rows_after = 0) AS exits,
    n_persistent / nullif(n_persistent + n_fixed, 0) AS persistence,
        n_fixed / nullif(n_fixed + n_exited_failing, 0) AS fix_share
FROM snapshot_transitions
