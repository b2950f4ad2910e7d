SELECT * FROM clean_listings WHERE year("Date") <> 2022
UNION ALL
SELECT * FROM refresh_clean_listings WHERE year("Date") = 2022
