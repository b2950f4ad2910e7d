WITH candidates AS (
    SELECT
        Id,
        livingArea AS declared,
        round(extracted_area)::BIGINT AS titled,
        round(extracted_area_d)::BIGINT AS described
    FROM dedupe_listings JOIN extract_text_areas USING (Id)
)
SELECT
    Id,
    coalesce(nullif(declared, 0), nullif(titled, 0), described) AS livingArea,
    CASE WHEN declared <> 0 THEN 'declared' WHEN titled <> 0 THEN 'title' ELSE 'description' END AS area_origin
FROM candidates
WHERE declared <> 0 OR titled <> 0 OR described <> 0
