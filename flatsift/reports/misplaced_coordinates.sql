SELECT
    Id,
    City,
    median(lon) OVER town AS centre_lon,
    median(lat) OVER town AS centre_lat,
    2 * 6371 * asin(least(1, sqrt(
        sin(radians(lat - centre_lat) / 2) ** 2
        + cos(radians(lat)) * cos(radians(centre_lat)) * sin(radians(lon - centre_lon) / 2) ** 2
    ))) AS distance_km
FROM clean_listings JOIN usable_points USING (Id)
WINDOW town AS (PARTITION BY City)
QUALIFY count(*) OVER town >= 3 AND distance_km > 25
