-- The incident fact without the wording of its evidence.
-- uses: collateral, outcomes, lookup_dimensions
SELECT snapshot_key, value_date_key, geography_key, type_key, appraiser_key, level_key, r.member_key AS rule_key,
    o.snapshot, o.appraisal_id, o.parcel_id, rule_id, severity, field_names, 1 AS incidents
FROM outcomes o JOIN collateral USING (row_no) JOIN lookup_dimensions r ON r.dimension_name = 'rule'
    AND r.member = rule_id
WHERE active AND status = 'FAIL'
