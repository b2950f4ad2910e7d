SELECT *, year("Date")::INTEGER AS "year" FROM clean_listings WHERE propertyType = 'apartment'
