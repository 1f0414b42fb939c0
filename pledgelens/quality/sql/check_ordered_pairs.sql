-- uses: read_appraisals
SELECT snapshot, appraisal_id, parcel_id, 'inspection_date' AS low_column, 'value_date' AS high_column,
    inspection_date AS low_value, value_date AS high_value
FROM read_appraisals WHERE read_inspection_date > read_value_date
UNION ALL
SELECT snapshot, appraisal_id, parcel_id, 'value_date', 'report_date', value_date, report_date
FROM read_appraisals WHERE read_value_date > read_report_date
UNION ALL
SELECT snapshot, appraisal_id, parcel_id, 'works_value', 'total_value', works_value, total_value
FROM read_appraisals WHERE read_works_value >= read_total_value
