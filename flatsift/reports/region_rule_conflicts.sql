WITH winners AS (
    SELECT
        Id,
        first(match_text ORDER BY priority, rule_id) AS fragment,
        first(region_name ORDER BY priority, rule_id) FILTER (match_on = 'district') AS district_region
    FROM rule_matches
    GROUP BY Id
)
SELECT District, Region, fragment, district_region, count(*) AS listings
FROM assign_region JOIN winners USING (Id)
WHERE Region <> district_region
GROUP BY ALL
