SELECT * EXCLUDE (rejection) FROM assessed_listings
WHERE rejection = 'overpriced' AND offerType = 'sale'
ORDER BY Price DESC, Id
