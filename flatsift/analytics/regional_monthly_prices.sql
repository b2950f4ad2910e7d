WITH months AS (
    SELECT
        Region,
        offerType,
        propertyType,
        date_trunc('month', "Date")::DATE AS "month",
        count(*) AS listings,
        avg(PricePerM2) AS mean_unit_price,
        median(PricePerM2::DOUBLE) AS median_unit_price,
        median(Price::DOUBLE) AS median_price
    FROM clean_listings
    GROUP BY ALL
)
SELECT m.*, median_unit_price / InflationIndex AS real_median_unit_price
FROM months m
LEFT JOIN build_inflation_table i ON i."Year" = year(m."month") AND i."Month" = month(m."month") AND InflationIndex > 0
