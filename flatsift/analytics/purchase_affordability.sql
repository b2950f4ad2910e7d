WITH sales AS (
    SELECT
        Region,
        year("Date")::INTEGER AS "year",
        propertyType,
        count(*) AS listings,
        median(Price::DOUBLE) AS median_price,
        median(PricePerM2::DOUBLE) AS median_unit_price
    FROM clean_listings
    WHERE offerType = 'sale'
    GROUP BY ALL
)
SELECT sales.*, wage, median_price / (12 * wage) AS years_of_wage, median_unit_price / wage AS wages_per_m2
FROM sales LEFT JOIN yearly_wages USING (Region, "year")
