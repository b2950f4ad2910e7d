SELECT * EXCLUDE (rejection) FROM assessed_listings
WHERE propertyType = 'apartment' AND livingArea BETWEEN 9 AND 370
ORDER BY PricePerM2, Id
