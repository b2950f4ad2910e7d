SELECT DISTINCT
    change_id,
    l.Id,
    Region,
    offerType,
    l.Price,
    ((changed_at AT TIME ZONE 'UTC')::DATE - "Date")::INTEGER AS days_listed
FROM price_events e JOIN build_base_listings l ON l.Id = e.id
WHERE withdrawn AND days_listed BETWEEN 0 AND 30
