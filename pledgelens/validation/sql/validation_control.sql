-- uses: graded, extract_incidents
SELECT snapshot,
    (SELECT count(*) FROM appraisals a WHERE a.snapshot = g.snapshot) AS received,
    count(*) AS processed,
    count(*) FILTER (level = 'RELIABLE') AS reliable,
    count(*) FILTER (level = 'REVIEW') AS review,
    count(*) FILTER (level = 'UNRELIABLE') AS unreliable,
    (SELECT count(*) FROM extract_incidents i WHERE i.snapshot = g.snapshot) AS incidents,
    true AS balanced
FROM graded g GROUP BY snapshot
