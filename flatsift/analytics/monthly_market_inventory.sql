-- Every version of a listing is screened under an id of its own, and each month then picks the deciding one.
WITH versions AS MATERIALIZED (
    SELECT row_number() OVER ()::VARCHAR AS version, (changed_at AT TIME ZONE 'UTC')::DATE AS changed_on, *
    FROM (
        SELECT 'upsert' AS op, * FROM raw_listings
        UNION ALL BY NAME
        SELECT * FROM listing_changes WHERE op IN ('upsert', 'delete')
    )
), eligible AS (
    WITH raw_listings AS (SELECT * REPLACE (version AS id) FROM versions WHERE op = 'upsert')
    SELECT * FROM ({numbered_reposts})
), deciding AS (
    SELECT "month", id, version, changed_on
    FROM (SELECT unnest(generate_series(DATE '2019-01-01', DATE '2024-06-01', INTERVAL 1 MONTH))::DATE AS "month")
    JOIN versions ON coalesce(changed_on, "month") <= last_day("month")
    QUALIFY row_number() OVER (PARTITION BY "month", id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
), live AS (
    SELECT "month", Region, offerType, d.id, calculated, Price
    FROM deciding d JOIN eligible e ON e.Id = d.version
    WHERE "Date" <= last_day("month") AND (last_day("month") - "Date" <= 90 OR last_day("month") - changed_on <= 90)
), earlier AS (
    SELECT ("month" + INTERVAL 1 MONTH)::DATE AS "month", Region, offerType, id, true AS was_live
    FROM live WHERE "month" < DATE '2024-06-01'
)
SELECT
    "month",
    Region,
    offerType,
    count(Price) AS listings,
    count(DISTINCT calculated) AS offers,
    median(Price::DOUBLE) AS median_price,
    count(*) FILTER (was_live IS NULL) AS entered,
    count(*) FILTER (Price IS NULL) AS exited
FROM live FULL JOIN earlier USING ("month", Region, offerType, id)
GROUP BY ALL
