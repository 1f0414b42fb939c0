-- uses: fact_collateral
SELECT row_number() OVER (ORDER BY snapshot_key, value_date_key, geography_key, type_key, appraiser_key, level_key,
    f.appraisal_id,
        f.parcel_id, snapshot, f.currency, purpose, value_date, level, attributable, has_loan, collateral_value,
            balance) AS record_no,
    snapshot_key, value_date_key, geography_key, type_key, appraiser_key, level_key,
        nullif(f.appraisal_id, '') AS appraisal_id,
    nullif(f.parcel_id, '') AS parcel_id, nullif(f.currency, '') AS currency, balance
FROM fact_collateral f
