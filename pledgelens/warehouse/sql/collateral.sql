-- Every appraisal with its fact columns and the attributes of its dimension members.
-- uses: graded, active_balance, dim_snapshot, lookup_dimensions
SELECT g.row_no, s.snapshot_key, coalesce(CAST(strftime(read_value_date, '%Y%m%d') AS INT), -1) AS value_date_key,
    coalesce(place.member_key, -1) AS geography_key, coalesce(kind.member_key, -1) AS type_key,
    coalesce(person.member_key, -1) AS appraiser_key, grade.member_key AS level_key,
    g.appraisal_id, g.parcel_id, g.snapshot, g.currency, g.purpose, read_value_date AS value_date, g.level,
    coalesce(id_rows = 1, false) AS attributable, b.balance IS NOT NULL AS has_loan,
        read_total_value AS collateral_value, b.balance,
    CASE WHEN read_total_value > 0 THEN CAST(CAST(
        (CAST(b.balance * 2000000 AS HUGEINT) + CAST(read_total_value * CAST(100 AS DECIMAL(19, 0)) AS HUGEINT))
        // CAST(read_total_value * CAST(200 AS DECIMAL(19, 0)) AS HUGEINT) AS DECIMAL(30, 0)) * 0.0001
            AS DECIMAL(24, 4)) END AS ltv,
    CAST(g.close_date - read_value_date AS INT) AS age_days, n_block, n_review,
    CAST(b.balance * if(g.currency = 'USD',
        (SELECT setting_value FROM run_settings WHERE setting_name = 'ranking_fx_rate'), 1)
        AS DECIMAL(38, 4)) AS ranking_balance,
    CASE WHEN g.level = 'UNRELIABLE' THEN b.balance END AS unreliable_exposure,
    coalesce(place.province, 'UNKNOWN') AS province, coalesce(place.canton, 'UNKNOWN') AS canton,
    coalesce(place.member, 'UNKNOWN') AS district, if(has_district, g.zone_name, 'UNKNOWN') AS zone_name,
    coalesce(kind.member, 'UNKNOWN') AS property_type, g.building, coalesce(person.member, 'UNKNOWN') AS appraiser_id,
    if(person.member IS NULL, false, CAST(person.detail AS BOOLEAN)) AS appraiser_active, grade.detail AS next_action,
    g.level != 'RELIABLE' AS flagged, no_appraisal_id, no_parcel_id
FROM graded g
JOIN dim_snapshot s USING (snapshot)
JOIN (FROM lookup_dimensions WHERE dimension_name = 'level') grade ON grade.member = g.level
LEFT JOIN (FROM lookup_dimensions WHERE dimension_name = 'geography' AND member_key > 0) place
    ON place.province = g.province AND place.canton = g.canton AND place.member = g.district
LEFT JOIN (FROM lookup_dimensions WHERE dimension_name = 'property_type' AND member_key > 0) kind
    ON kind.member = g.property_type
LEFT JOIN (FROM lookup_dimensions WHERE dimension_name = 'appraiser' AND member_key > 0) person
    ON person.member = g.appraiser_id
LEFT JOIN active_balance b ON b.snapshot = g.snapshot AND b.appraisal_id = if(id_rows = 1, g.appraisal_id, NULL)
