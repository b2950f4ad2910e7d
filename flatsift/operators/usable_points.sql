WITH parsed AS (
    SELECT DISTINCT Id, try_cast(Longitude AS DOUBLE) AS lon, try_cast(Latitude AS DOUBLE) AS lat
    FROM standardize_listings
    WHERE regexp_full_match(
        Longitude || ';' || Latitude || ';', '([\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*;){2}'
    )
)
SELECT * FROM parsed WHERE abs(lon) <= 180 AND abs(lat) <= 90 AND NOT (lon = 0 AND lat = 0)
