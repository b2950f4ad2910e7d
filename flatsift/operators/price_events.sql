SELECT DISTINCT id, changed_at, change_id, op = 'delete' AS withdrawn, CASE
    WHEN op = 'upsert' AND regexp_full_match(data_pricetotal, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
    THEN try_cast(try_cast(data_pricetotal AS DECIMAL(38, 0)) AS BIGINT)
END AS price
FROM listing_changes
WHERE op IN ('upsert', 'delete')
