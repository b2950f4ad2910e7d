SELECT *, CASE WHEN livingArea <> 0 THEN
    (sign(livingArea) * ((2 * Price::HUGEINT + abs(livingArea::HUGEINT)) // (2 * abs(livingArea::HUGEINT))))::BIGINT
END AS PricePerM2
FROM dedupe_listings
