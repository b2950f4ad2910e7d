WITH fingerprinted AS (
    SELECT concat(propertyType, '-', offerType, '-', livingArea, '-', Price, '-', year("Date"), '-',
                  City, '-', District, '-', Region, '-', Title) AS calculated, *
    FROM build_base_listings
)
SELECT calculated, row_number() OVER (PARTITION BY calculated ORDER BY "Date" DESC, Id) AS cc, * EXCLUDE (calculated)
FROM fingerprinted
