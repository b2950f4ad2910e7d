WITH restated AS (
    WITH raw_listings AS (SELECT * FROM converted_listings)
    SELECT Id, outcome, PricePerM2 FROM ({explain_listing_outcomes}) LEFT JOIN ({clean_listings}) USING (Id)
)
SELECT DISTINCT
    s.Id, "Date", Price, Currency, rate, price_czk,
    o.outcome AS outcome_before, r.outcome AS outcome_after, PricePerM2 AS unit_price_czk
FROM standardize_listings s
JOIN converted_listings USING (Id) JOIN explain_listing_outcomes o USING (Id) JOIN restated r USING (Id)
