-- uses: verify_lookups, validation_control, score_validator, build_warehouse, memo_figures
WITH stages(stage_no, stage_name, result_rows, problems) AS (
    SELECT 1, 'verify_lookups', count(*), count(*) FILTER (verdict = 'ERROR') FROM verify_lookups
    UNION ALL SELECT 2, 'validate_snapshots', (SELECT count(*) FROM appraisals), count(*) FILTER (NOT balanced)
    FROM validation_control
    UNION ALL SELECT 3, 'score_validator', count(*), CAST(coalesce(sum(missed + unexpected), 0) AS BIGINT)
    FROM score_validator
    UNION ALL SELECT 4, 'build_warehouse', count(*), count(*) FILTER (verdict = 'FAILED') FROM build_warehouse
    UNION ALL SELECT 5, 'memo_figures', count(*), count(*) FILTER (NOT releasable) FROM memo_figures
)
SELECT *, if(problems = 0, 'OK', 'FAILED') AS outcome FROM stages
