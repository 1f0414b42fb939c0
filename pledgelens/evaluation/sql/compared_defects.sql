-- Each distinct defect, and whether it is in the log, among the incidents, or both.
-- uses: extract_incidents
WITH logged AS (SELECT DISTINCT snapshot, appraisal_id, parcel_id, rule_id FROM known_defects),
found AS (SELECT DISTINCT snapshot, appraisal_id, parcel_id, rule_id FROM extract_incidents)
SELECT *, 'CORRECT' AS kind FROM (FROM logged INTERSECT FROM found)
UNION ALL SELECT *, 'MISSED' FROM (FROM logged EXCEPT FROM found)
UNION ALL SELECT *, 'UNEXPECTED' FROM (FROM found EXCEPT FROM logged)
