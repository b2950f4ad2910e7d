SELECT * EXCLUDE ("year") FROM clean_apartments WHERE "Date" = DATE '2021-02-10'
