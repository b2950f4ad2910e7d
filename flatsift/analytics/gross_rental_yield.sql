SELECT
    Region,
    District,
    "year",
    count(*) FILTER (offerType = 'rent') AS rent_listings,
    count(*) FILTER (offerType = 'sale') AS sale_listings,
    median(PricePerM2::DOUBLE) FILTER (offerType = 'rent') AS rent_per_m2,
    median(PricePerM2::DOUBLE) FILTER (offerType = 'sale') AS sale_per_m2,
    12 * rent_per_m2 / sale_per_m2 AS gross_yield
FROM clean_apartments
GROUP BY Region, District, "year"
