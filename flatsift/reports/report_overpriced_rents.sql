SELECT * EXCLUDE (rejection) FROM assessed_listings
WHERE rejection = 'overpriced' AND offerType = 'rent'
ORDER BY Price, Id
