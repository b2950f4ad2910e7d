SELECT
    Id,
    PricePerM2,
    rank() OVER country AS national_rank,
    percent_rank() OVER country AS national_percentile,
    rank() OVER town AS city_rank,
    percent_rank() OVER town AS city_percentile
FROM clean_listings
WINDOW
    country AS (PARTITION BY offerType, propertyType, year("Date") ORDER BY PricePerM2),
    town AS (PARTITION BY offerType, propertyType, year("Date"), City ORDER BY PricePerM2)
