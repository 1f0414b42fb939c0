-- uses: compared_defects
SELECT kind, snapshot, appraisal_id, parcel_id, rule_id, count(*) OVER (PARTITION BY kind, rule_id) AS rule_total,
    rank() OVER (PARTITION BY kind ORDER BY snapshot, appraisal_id, parcel_id, rule_id) <= 5 AS is_example
FROM compared_defects WHERE kind != 'CORRECT'
