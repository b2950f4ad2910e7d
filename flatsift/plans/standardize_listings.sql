WITH syntax AS (SELECT '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*' AS number)
SELECT
    id AS Id,
    CASE WHEN regexp_matches(createdat, '^\d{4}-\d\d-\d\d') AND NOT starts_with(createdat, '0000')
        THEN try_cast(createdat[:10] AS DATE) END AS "Date",
    data_title AS Title,
    data_description AS Description,
    data_arrangement AS Arrangement,
    data_offertype AS offerType,
    data_type AS propertyType,
    CASE WHEN regexp_full_match(data_pricetotal, (SELECT number FROM syntax))
        THEN try_cast(try_cast(data_pricetotal AS DECIMAL(38, 0)) AS BIGINT) END AS Price,
    data_pricecurrency AS Currency,
    CASE WHEN regexp_full_match(data_livingarea, (SELECT number FROM syntax))
        THEN try_cast(try_cast(data_livingarea AS DECIMAL(38, 0)) AS BIGINT) END AS livingArea,
    CASE WHEN data_url IS NOT NULL
        THEN coalesce(string_split(string_split(data_url, '/')[3], '.')[2], '') END AS Source,
    googlegeometry_location_coordinates_0 AS Longitude,
    googlegeometry_location_coordinates_1 AS Latitude,
    data_address AS Address,
    data_city AS City,
    CASE WHEN trim(data_district, ' ') <> '' THEN trim(data_district, ' ') ELSE data_city END AS District
FROM raw_listings
