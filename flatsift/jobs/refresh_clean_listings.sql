WITH raw_listings AS (SELECT * FROM merge_listing_changes)
SELECT * FROM ({clean_listings})
