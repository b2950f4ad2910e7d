WITH identifiable AS (
    SELECT *, lower(trim(Address, ' ')) AS place
    FROM clean_listings WHERE regexp_matches(Address, '[0-9]') AND Source <> ''
)
SELECT a.Id AS id_a, b.Id AS id_b, abs(a."Date" - b."Date")::INTEGER AS days_apart, abs(a.Price - b.Price) AS price_gap
FROM identifiable a JOIN identifiable b USING (place, offerType, propertyType, livingArea)
WHERE a.Id < b.Id AND a.Source <> b.Source AND abs(a."Date" - b."Date") <= 30
    AND 100 * greatest(a.Price, b.Price)::HUGEINT <= 105 * least(a.Price, b.Price)::HUGEINT
