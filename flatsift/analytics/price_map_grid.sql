SELECT
    floor(100 * try_cast(Longitude AS DECIMAL(30, 25)))::INTEGER AS cell_x,
    floor(100 * try_cast(Latitude AS DECIMAL(30, 25)))::INTEGER AS cell_y,
    offerType,
    propertyType,
    count(*) AS listings,
    median(PricePerM2::DOUBLE) AS median_unit_price,
    max("Date") AS last_date
FROM clean_listings JOIN usable_points USING (Id)
GROUP BY ALL
