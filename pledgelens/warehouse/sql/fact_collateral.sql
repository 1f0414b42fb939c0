-- uses: collateral
SELECT snapshot_key, value_date_key, geography_key, type_key, appraiser_key, level_key, appraisal_id, parcel_id,
    snapshot,
    currency, purpose, value_date, level, attributable, has_loan, collateral_value, balance, ltv, age_days, n_block,
        n_review,
    ranking_balance, unreliable_exposure
FROM collateral
