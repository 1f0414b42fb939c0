WITH cells(table_name, column_name, bad_value, allowed) AS (
    SELECT 'appraisals', 'purpose', purpose, ['mortgage', 'leasing', 'revaluation', 'insurance', 'accounting', 'sale']
    FROM appraisals
    UNION ALL SELECT 'appraisals', 'currency', currency, ['CRC', 'USD'] FROM appraisals
    UNION ALL SELECT 'loans', 'currency', currency, ['CRC', 'USD'] FROM loans
    UNION ALL SELECT 'loans', 'status', status, ['ACTIVE', 'CANCELLED'] FROM loans
)
SELECT table_name, column_name, bad_value, count(*) AS row_count
FROM cells WHERE list_contains(allowed, bad_value) IS NOT TRUE GROUP BY ALL
