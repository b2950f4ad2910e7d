SELECT
    date_trunc('week', "Date")::DATE AS week_start,
    Region,
    offerType,
    count(*) AS listings,
    try_cast(sum(Price) AS BIGINT) AS price_sum,
    min(Price) AS min_price,
    max(Price) AS max_price
FROM (SELECT DISTINCT * FROM build_base_listings)
GROUP BY ALL
