-- uses: collateral
SELECT snapshot, appraisal_id, parcel_id, zone_name, level, currency, balance, ltv,
    ranking_balance AS ranking_equivalent
FROM collateral WHERE has_loan
