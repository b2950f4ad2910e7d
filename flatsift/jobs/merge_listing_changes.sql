WITH latest AS (
    SELECT * FROM listing_changes
    WHERE op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT DISTINCT * FROM raw_listings WHERE id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT * EXCLUDE (change_id, op, changed_at) FROM latest WHERE op = 'upsert'
