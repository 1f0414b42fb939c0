-- Every appraisal once per slicer, with its member there.
-- uses: collateral
FROM (
    SELECT row_no, snapshot, snapshot_key, flagged, age_days, currency, balance, collateral_value, unreliable_exposure,
        appraiser_id, zone_name AS "ZONE", c.province AS "PROVINCE",
        if(geography_key = -1, 'UNKNOWN', c.province || ' / ' || c.canton) AS "CANTON",
        if(geography_key = -1, 'UNKNOWN', c.province || ' / ' || c.canton || ' / ' || c.district) AS "DISTRICT",
        property_type AS "TYPE", appraiser_id AS "APPRAISER", c.level AS "LEVEL",
        coalesce(strftime(value_date, '%Y'), 'UNKNOWN') AS "YEAR",
        coalesce(strftime(value_date, '%Y') || '-Q' || quarter(value_date), 'UNKNOWN') AS "QUARTER",
        coalesce(strftime(value_date, '%Y-%m'), 'UNKNOWN') AS "MONTH"
    FROM collateral c
) UNPIVOT INCLUDE NULLS (member FOR slicer IN (
    "ZONE", "PROVINCE", "CANTON", "DISTRICT", "TYPE", "APPRAISER", "LEVEL", "YEAR", "QUARTER", "MONTH"
))
