WITH checked AS (
    SELECT s.*, r.data_pricetotal, r.data_livingarea, p.lon
    FROM standardize_listings s
    JOIN (SELECT DISTINCT id, data_pricetotal, data_livingarea FROM raw_listings) r ON r.id = s.Id
    LEFT JOIN usable_points p ON p.Id = s.Id
), counts AS (
    SELECT
        count(*) AS checked_rows,
        count(*) - count(DISTINCT Id) AS repeated_id,
        count(*) FILTER ("Date" IS NULL) AS bad_date,
        count(*) FILTER (Price IS NULL AND data_pricetotal <> '') AS bad_price,
        count(*) FILTER (livingArea IS NULL AND data_livingarea <> '') AS bad_area,
        count(*) FILTER ((offerType IN ('rent', 'sale', 'auction')) IS NOT TRUE) AS unknown_offer,
        count(*) FILTER ((propertyType IN ('apartment', 'house', 'commercial', 'land', 'other')) IS NOT TRUE)
            AS unknown_type,
        count(*) FILTER (coalesce(City, '') = '') AS no_city,
        count(*) FILTER (lon IS NULL) AS bad_coordinates
    FROM checked
)
SELECT check_name, failed_rows, checked_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (checked_rows)) INTO NAME check_name VALUE failed_rows)
