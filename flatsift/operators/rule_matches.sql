SELECT l.Id, r.*
FROM (SELECT DISTINCT Id, District, Address FROM standardize_listings) l
JOIN region_rules r ON CASE r.match_on
    WHEN 'district' THEN l.District = r.match_text
    WHEN 'address' THEN contains(lower(l.Address), lower(r.match_text))
END
