WITH placed AS (
    SELECT DISTINCT Id, coalesce(District, '') AS District, coalesce(City, '') AS City, Region FROM screened_listings
), suggestions AS (
    SELECT City, Region AS suggested_region, count(*) AS votes
    FROM placed
    WHERE Region <> 'Not recognized' AND City <> ''
    GROUP BY City, Region
    QUALIFY row_number() OVER (PARTITION BY City ORDER BY count(*) DESC, Region) = 1
)
SELECT District, City, count(*) AS listings, suggested_region, coalesce(votes, 0) AS support
FROM placed LEFT JOIN suggestions USING (City)
WHERE Region = 'Not recognized'
GROUP BY ALL
