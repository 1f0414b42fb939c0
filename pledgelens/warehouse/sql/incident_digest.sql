-- The digest without the wording of its detail.
-- uses: extract_incidents
SELECT snapshot, appraisal_id, parcel_id, string_agg(DISTINCT rule_id, ', ' ORDER BY rule_id) AS failed_rules,
    string_agg(DISTINCT rule_owner, ', ' ORDER BY rule_owner) AS owners
FROM extract_incidents JOIN rule_catalog USING (rule_id) GROUP BY ALL
