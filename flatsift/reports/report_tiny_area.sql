SELECT * EXCLUDE (PricePerM2, rejection) FROM assessed_listings WHERE rejection = 'tiny'
