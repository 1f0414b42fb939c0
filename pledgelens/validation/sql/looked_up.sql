-- Every appraisal with its district, property type and value band.
-- uses: read_appraisals
SELECT a.*, d.zone_name, d.centre_lat, d.centre_lon, d.radius_km, t.building, t.coverage_min, t.coverage_max,
    b.unit_min, b.unit_max,
    d.district IS NOT NULL AS has_district,
    t.property_type IS NOT NULL AS has_type
FROM read_appraisals a
LEFT JOIN districts d ON d.province = a.province AND d.canton = a.canton AND d.district = a.district
LEFT JOIN property_types t ON t.property_type = a.property_type
LEFT JOIN value_bands b ON b.zone_name = d.zone_name AND b.property_type = a.property_type AND b.currency = a.currency
    AND b.unit_min IS NOT NULL AND b.unit_max IS NOT NULL
