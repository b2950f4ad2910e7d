SELECT * EXCLUDE (failures) FROM screened_listings WHERE len(failures) = 0
