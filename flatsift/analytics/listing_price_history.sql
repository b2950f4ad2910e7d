WITH starts AS (
    SELECT * FROM price_events
    WINDOW history AS (PARTITION BY id ORDER BY changed_at, change_id)
    QUALIFY withdrawn IS DISTINCT FROM lag(withdrawn) OVER history OR price IS DISTINCT FROM lag(price) OVER history
)
SELECT
    id,
    (row_number() OVER history)::INTEGER AS "version",
    changed_at AT TIME ZONE 'UTC' AS valid_from,
    lead(changed_at) OVER history AT TIME ZONE 'UTC' AS valid_to,
    withdrawn,
    price,
    try_cast(price::HUGEINT - lag(price) OVER history AS BIGINT) AS price_change
FROM starts
WINDOW history AS (PARTITION BY id ORDER BY changed_at, change_id)
