WITH located AS (
    SELECT Id, offerType, "Date", livingArea, PricePerM2, lon, lat FROM clean_apartments JOIN usable_points USING (Id)
), pairs AS (
    SELECT s.Id, c.Id AS comparable_id, c."Date", c.PricePerM2, round(2 * 6371000 * asin(least(1, sqrt(
        sin(radians(c.lat - s.lat) / 2) ** 2
        + cos(radians(s.lat)) * cos(radians(c.lat)) * sin(radians(c.lon - s.lon) / 2) ** 2
    ))))::INTEGER AS distance_m
    FROM located s JOIN located c USING (offerType)
    WHERE s."Date" - c."Date" BETWEEN 1 AND 180 AND 10 * abs(c.livingArea - s.livingArea) <= s.livingArea
)
SELECT
    Id,
    (row_number() OVER (PARTITION BY Id ORDER BY distance_m, "Date" DESC, comparable_id))::INTEGER AS "position",
    comparable_id,
    distance_m,
    PricePerM2 AS comparable_unit_price
FROM pairs
WHERE distance_m <= 1000
QUALIFY "position" <= 3
