WITH evidence AS (
    SELECT
        Id,
        r.livingArea,
        extracted_area_d,
        propertyType = 'apartment' AND area_after_oversized <= 15 AND extracted_area_d > area_after_oversized
            AND extracted_area_first <> area_after_oversized AS would_grow,
        propertyType = 'apartment' AND area_after_undersized > 200 AND extracted_area_d < area_after_undersized
            AND Title IS NOT NULL AND (extracted_area_d > 70 OR NOT is_large) AS would_shrink
    FROM area_evidence JOIN repair_apartment_area r USING (Id) JOIN large_layouts USING (Id)
)
SELECT DISTINCT
    x.id AS Id,
    repair_name,
    CASE
        WHEN repair_name NOT IN ('undersized', 'layout') THEN 'unknown_repair'
        WHEN r.id IS NULL THEN 'unknown_listing'
        WHEN e.Id IS NULL THEN 'removed_earlier'
        WHEN if(repair_name = 'undersized', would_grow, would_shrink) THEN 'in_effect'
        ELSE 'not_needed'
    END AS status,
    livingArea,
    CASE WHEN status = 'in_effect' THEN round(extracted_area_d)::BIGINT END AS declined_area
FROM repair_exemptions x LEFT JOIN raw_listings r ON r.id = x.id LEFT JOIN evidence e ON e.Id = x.id
