-- uses: read_appraisals
SELECT snapshot, appraisal_id, count(*) AS row_count FROM read_appraisals WHERE NOT no_appraisal_id GROUP BY ALL
