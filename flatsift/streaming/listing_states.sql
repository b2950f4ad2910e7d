SELECT
    id,
    count(*) OVER listing AS changes,
    changed_at AT TIME ZONE 'UTC' AS last_changed_at,
    NOT withdrawn AS active,
    price AS current_price,
    max(price) OVER listing AS highest_price
FROM price_events
WINDOW listing AS (PARTITION BY id)
QUALIFY row_number() OVER (listing ORDER BY changed_at DESC, change_id DESC) = 1
