-- uses: read_loans
SELECT snapshot, appraisal_id, sum(read_balance) AS balance, count(*) AS loan_rows
FROM read_loans WHERE status = 'ACTIVE' AND read_balance > 0 GROUP BY ALL
