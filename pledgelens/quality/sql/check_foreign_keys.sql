WITH orphans(parent_table, key_1, key_2, key_3) AS (
    SELECT 'districts', province, canton, district
    FROM appraisals ANTI JOIN districts USING (province, canton, district)
    UNION ALL SELECT 'property_types', property_type, NULL, NULL
    FROM appraisals ANTI JOIN property_types USING (property_type)
    UNION ALL SELECT 'appraisers', appraiser_id, NULL, NULL FROM appraisals ANTI JOIN appraisers USING (appraiser_id)
    UNION ALL SELECT 'appraisals', snapshot, appraisal_id, NULL
    FROM loans ANTI JOIN appraisals USING (snapshot, appraisal_id)
)
SELECT *, count(*) AS row_count FROM orphans GROUP BY ALL
