WITH RECURSIVE links (here, there) AS (
    SELECT id_a, id_b FROM cross_portal_matches UNION ALL SELECT id_b, id_a FROM cross_portal_matches
), reach (Id, member) AS (
    SELECT Id, Id FROM clean_listings
    UNION
    SELECT Id, there FROM reach JOIN links ON member = here
)
SELECT r.Id, min(member) AS property_id, count(*) AS listings, min("Date") AS first_date, max("Date") AS last_date
FROM reach r JOIN clean_listings l ON l.Id = r.member
GROUP BY r.Id
