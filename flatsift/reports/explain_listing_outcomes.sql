WITH replacements AS (
    SELECT DISTINCT older.Id, newest.Id AS replaced_by
    FROM numbered_reposts older JOIN numbered_reposts newest USING (calculated)
    WHERE newest.cc = 1 AND older.Id <> newest.Id
)
SELECT DISTINCT
    s.Id,
    CASE
        WHEN len(s.failures) > 0 THEN s.failures[1]
        WHEN r.replaced_by IS NOT NULL THEN 'repost'
        WHEN a.Id IS NULL THEN 'no_area'
        ELSE coalesce(a.rejection, 'kept')
    END AS outcome,
    r.replaced_by
FROM screened_listings s LEFT JOIN replacements r ON r.Id = s.Id LEFT JOIN assessed_listings a ON a.Id = s.Id
