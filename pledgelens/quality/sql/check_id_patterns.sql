WITH cells(table_name, column_name, bad_value, fits) AS (
    SELECT 'appraisals', 'appraisal_id', appraisal_id, regexp_full_match(appraisal_id, 'AV-\d{4}-\d{6,}')
    FROM appraisals
    UNION ALL SELECT 'appraisals', 'parcel_id', parcel_id, regexp_full_match(parcel_id, '\d-\d{6,}(-\d{3})?')
    FROM appraisals
    UNION ALL SELECT 'appraisals', 'appraiser_id', appraiser_id, regexp_full_match(appraiser_id, 'PER-\d{3}')
    FROM appraisals
    UNION ALL SELECT 'loans', 'loan_id', loan_id, regexp_full_match(loan_id, 'CR-\d{6,}') FROM loans
)
SELECT table_name, column_name, bad_value, count(*) AS row_count FROM cells WHERE fits IS NOT TRUE GROUP BY ALL
