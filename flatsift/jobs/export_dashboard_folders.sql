SELECT
    year("Date")::INTEGER AS "year",
    Region,
    count(*) AS listings,
    try_cast(sum(Price) AS BIGINT) AS price_sum,
    min("Date") AS first_date,
    max("Date") AS last_date
FROM clean_listings
GROUP BY ALL
