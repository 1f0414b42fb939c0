SELECT 'geography' AS dimension_name, CAST(rank() OVER (ORDER BY province, canton, district) AS INT) AS member_key,
    district AS member, province, canton, zone_name AS detail
FROM districts
UNION ALL SELECT 'property_type', CAST(rank() OVER (ORDER BY property_type) AS INT), property_type, NULL, NULL, building
FROM property_types
UNION ALL SELECT 'appraiser', CAST(rank() OVER (ORDER BY appraiser_id) AS INT), appraiser_id, NULL, NULL,
    CAST(active AS VARCHAR) FROM appraisers
UNION ALL SELECT 'rule', CAST(rank() OVER (ORDER BY rule_id) AS INT), rule_id, NULL, NULL, severity FROM rule_catalog
UNION ALL VALUES
    ('level', 1, 'RELIABLE', NULL, NULL, 'NONE'),
    ('level', 2, 'REVIEW', NULL, NULL, 'DOCUMENT_CHECK'),
    ('level', 3, 'UNRELIABLE', NULL, NULL, 'REINSPECTION'),
    ('geography', -1, 'UNKNOWN', 'UNKNOWN', 'UNKNOWN', 'UNKNOWN'),
    ('property_type', -1, 'UNKNOWN', NULL, NULL, 'NOT_APPLICABLE'),
    ('appraiser', -1, 'UNKNOWN', NULL, NULL, 'false')
