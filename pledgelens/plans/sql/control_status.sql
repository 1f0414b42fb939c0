-- uses: build_warehouse
SELECT count(*) AS checks, count(*) FILTER (verdict = 'FAILED') AS failed_checks,
    if(bool_and(published), 'OK', 'FAILED') AS verdict
FROM build_warehouse
