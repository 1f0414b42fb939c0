-- uses: judged
SELECT snapshot, appraisal_id, parcel_id, r05 AS status, nullif(date_outcome, r05) AS reason,
    read_inspection_date AS inspection_date, read_value_date AS value_date, read_report_date AS report_date
FROM judged
