-- uses: read_loans, id_multiplicity
SELECT snapshot, currency, if(row_count > 1, 'SHARED_ID', 'NO_APPRAISAL') AS reason,
    count(DISTINCT loan_id) AS loan_count, sum(read_balance) AS balance
FROM read_loans LEFT JOIN id_multiplicity USING (snapshot, appraisal_id)
WHERE status = 'ACTIVE' AND row_count IS DISTINCT FROM 1 GROUP BY ALL
