WITH evidence AS (
    SELECT
        Id,
        f.livingArea AS area_before,
        propertyType = 'apartment' AS is_apartment,
        extracted_area_d AS described,
        extracted_area_first AS first_described,
        is_large,
        Id IN (SELECT id FROM repair_exemptions WHERE repair_name = 'undersized') AS keeps_small,
        Id IN (SELECT id FROM repair_exemptions WHERE repair_name = 'layout') AS keeps_large
    FROM fill_missing_area f
    JOIN dedupe_listings USING (Id)
    JOIN extract_text_areas USING (Id)
    JOIN large_layouts USING (Id)
)
SELECT
    Id,
    area_before,
    (is_apartment AND area_before > 350 AND described < area_before) IS TRUE AS oversized,
    if(oversized, round(described)::BIGINT, area_before) AS area_after_oversized,
    (is_apartment AND NOT keeps_small AND area_after_oversized <= 15 AND described > area_after_oversized
        AND first_described <> area_after_oversized) IS TRUE AS undersized,
    if(undersized, round(described)::BIGINT, area_after_oversized) AS area_after_undersized,
    (is_apartment AND NOT keeps_large AND area_after_undersized > 200 AND described < area_after_undersized
        AND is_large IS NOT NULL AND (described > 70 OR NOT is_large)) IS TRUE AS layout,
    if(layout, round(described)::BIGINT, area_after_undersized) AS livingArea
FROM evidence
