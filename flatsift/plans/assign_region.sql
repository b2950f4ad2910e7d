WITH winners AS (SELECT Id, first(region_name ORDER BY priority, rule_id) AS region_name FROM rule_matches GROUP BY Id)
SELECT DISTINCT Id, District, Address, coalesce(region_name, 'Not recognized') AS Region
FROM standardize_listings LEFT JOIN winners USING (Id)
