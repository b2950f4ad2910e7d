SELECT
    offerType,
    Region,
    "year",
    propertyType,
    count(*) AS listings,
    avg(Price) AS mean_price,
    avg(livingArea) AS mean_area,
    median(PricePerM2::DOUBLE) AS median_unit_price
FROM (SELECT *, year("Date")::INTEGER AS "year" FROM clean_listings)
GROUP BY offerType, CUBE (Region, "year", propertyType)
