SELECT
    Region,
    District,
    offerType,
    "year",
    (row_number() OVER (peers ORDER BY PricePerM2, "Date" DESC, Id))::INTEGER AS "position",
    Id,
    PricePerM2,
    PricePerM2 / median(PricePerM2::DOUBLE) OVER peers AS ratio_to_median
FROM clean_apartments
WHERE Currency = 'CZK'
WINDOW peers AS (PARTITION BY Region, District, offerType, "year")
QUALIFY "position" <= 5
