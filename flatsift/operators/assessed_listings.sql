-- The deduplicated listings that have an area, repaired, with their unit price and the rule that rejects them.
WITH repaired AS (
    SELECT d.* REPLACE (
        replace(Title, chr(160), ' ') AS Title,
        replace(Description, chr(160), ' ') AS Description,
        r.livingArea AS livingArea
    )
    FROM dedupe_listings d JOIN repair_apartment_area r USING (Id)
)
SELECT
    *,
    CASE WHEN livingArea > 0
        THEN ((2 * Price::HUGEINT + livingArea) // (2 * livingArea::HUGEINT))::BIGINT END AS PricePerM2,
    CASE
        WHEN livingArea < 9 THEN 'tiny'
        WHEN propertyType <> 'apartment' THEN NULL
        WHEN livingArea > 370 THEN 'huge'
        WHEN offerType = 'sale' AND Price > if(livingArea < 120, 40000000, 85000000) THEN 'overpriced'
        WHEN offerType = 'rent' AND Price > if(livingArea < 120, 150000, 250000) THEN 'overpriced'
    END AS rejection
FROM repaired
