-- uses: read_loans, id_multiplicity
SELECT l.snapshot, l.currency, count(*) AS loan_rows, count(*) - count(read_balance) AS unreadable_rows,
    coalesce(sum(read_balance), 0) AS total_balance,
    coalesce(sum(read_balance) FILTER (row_count = 1 AND read_balance > 0), 0) AS attributed,
    coalesce(sum(read_balance) FILTER (row_count > 1), 0) AS shared_id,
    coalesce(sum(read_balance) FILTER (row_count IS NULL), 0) AS no_appraisal,
    coalesce(sum(read_balance) FILTER (row_count = 1 AND read_balance <= 0), 0) AS non_positive,
    coalesce(sum(read_balance) FILTER (row_count = 1 AND read_balance > 0 AND a.currency IS DISTINCT FROM l.currency),
        0) AS other_currency
FROM read_loans l
LEFT JOIN (SELECT * FROM id_multiplicity JOIN appraisals USING (snapshot, appraisal_id)
    QUALIFY row_number() OVER (PARTITION BY snapshot, appraisal_id) = 1) a USING (snapshot, appraisal_id)
WHERE status = 'ACTIVE' GROUP BY ALL
