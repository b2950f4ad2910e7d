SELECT * EXCLUDE (rejection) FROM assessed_listings WHERE rejection IS NULL
