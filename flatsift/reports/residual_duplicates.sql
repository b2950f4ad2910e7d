WITH fingerprinted AS (
    SELECT Id, "Date", concat(propertyType, '-', offerType, '-', livingArea, '-', Price, '-', year("Date"), '-',
                              City, '-', District, '-', Region, '-', Title) AS calculated
    FROM clean_listings
)
SELECT
    Id,
    calculated,
    first(Id) OVER (PARTITION BY calculated ORDER BY "Date" DESC, Id) AS duplicate_of,
    count(*) OVER (PARTITION BY calculated) AS group_size
FROM fingerprinted
QUALIFY Id <> duplicate_of
