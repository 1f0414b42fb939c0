SELECT 'appraisal' AS key_name, snapshot, appraisal_id AS record_id, CAST(NULL AS VARCHAR) AS parcel_id,
    count(*) AS row_count
FROM appraisals GROUP BY snapshot, appraisal_id HAVING count(*) > 1
UNION ALL
SELECT 'appraisal_parcel', snapshot, appraisal_id, parcel_id, count(*)
FROM appraisals GROUP BY snapshot, appraisal_id, parcel_id HAVING count(*) > 1
UNION ALL
SELECT 'loan', snapshot, loan_id, NULL, count(*) FROM loans GROUP BY snapshot, loan_id HAVING count(*) > 1
