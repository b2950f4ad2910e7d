WITH counted AS (
    SELECT *, try_cast(regexp_extract(concat(Arrangement, ' ', Title), '([1-9])\+(kk|1)', 1, 'i') AS INTEGER) AS rooms
    FROM clean_apartments
)
SELECT
    Region,
    offerType,
    "year",
    count(*) AS listings,
    median(Price::DOUBLE) FILTER (rooms = 1) AS rooms_1,
    median(Price::DOUBLE) FILTER (rooms = 2) AS rooms_2,
    median(Price::DOUBLE) FILTER (rooms = 3) AS rooms_3,
    median(Price::DOUBLE) FILTER (rooms >= 4) AS rooms_4_plus,
    median(Price::DOUBLE) FILTER (rooms IS NULL) AS rooms_unknown
FROM counted
GROUP BY ALL
