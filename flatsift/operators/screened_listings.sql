-- Every standardized row with its region and the eligibility conditions it fails, in order.
SELECT s.*, a.Region, list_filter([
    CASE WHEN s."Date" IS NULL THEN 'bad_date' END,
    CASE WHEN s."Date" < DATE '2019-01-01' THEN 'too_old' END,
    CASE WHEN (s.Price >= CASE s.offerType WHEN 'rent' THEN 4000 WHEN 'sale' THEN 2000000 END) IS NOT TRUE
        THEN 'offer_or_price' END,
    CASE WHEN (s.propertyType IN ('commercial', 'land', 'other')) IS NOT FALSE THEN 'property_type' END,
    CASE WHEN contains(lower(s.Description), 'pokoj') IS NOT FALSE THEN 'description' END,
    CASE WHEN (s.City = '' OR s.District = '' OR a.Region = 'Not recognized') IS NOT FALSE THEN 'location' END
], lambda name: name IS NOT NULL) AS failures
FROM standardize_listings s JOIN assign_region a USING (Id)
