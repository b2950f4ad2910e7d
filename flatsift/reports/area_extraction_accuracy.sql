WITH declaring AS (
    SELECT coalesce(Source, '') AS Source, livingArea, extracted_area, extracted_area_d, extracted_area_first
    FROM dedupe_listings JOIN extract_text_areas USING (Id)
    WHERE livingArea > 0
)
SELECT
    Source,
    extractor,
    count(*) AS listings,
    count(reading) AS "found",
    count(*) FILTER (abs(round(reading) - livingArea) <= 1) AS agreeing,
    count(*) FILTER (round(reading) - livingArea < -1) AS too_small,
    count(*) FILTER (round(reading) - livingArea > 1) AS too_large
FROM declaring UNPIVOT INCLUDE NULLS (reading FOR extractor IN (extracted_area, extracted_area_d, extracted_area_first))
GROUP BY Source, extractor
