-- uses: read_appraisals, read_loans
SELECT 'appraisals' AS table_name, 'built_unit_value' AS column_name, snapshot, appraisal_id AS record_id
FROM read_appraisals WHERE read_built_area > 0 AND no_built_unit_value
UNION ALL SELECT 'loans', 'appraisal_id', snapshot, loan_id FROM read_loans WHERE status = 'ACTIVE' AND no_appraisal_id
UNION ALL SELECT 'loans', 'balance', snapshot, loan_id FROM read_loans WHERE status = 'ACTIVE' AND no_balance
