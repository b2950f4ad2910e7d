WITH texts AS (
    SELECT DISTINCT
        id AS Id,
        trim(replace(data_title, chr(160), ' '), ' ') AS title,
        trim(replace(data_description, chr(160), ' '), ' ') AS description
    FROM raw_listings
), found AS (
    -- The number before "m²" or "m2": in a title, of two or more digits in a description, and of any size.
    SELECT Id, [
        regexp_extract(title, '(([^+]\d+[\s\v])?\d\d+([.,]?\d*)?)[\s\v]*m[²2]', 1, 'i'),
        regexp_extract(description, '(\d\d+[.,]?\d*)[\s\v]*m[²2]', 1, 'i'),
        regexp_extract(description, '(\d+[.,]?\d*)[\s\v]*m[²2]', 1, 'i')
    ] AS written
    FROM texts
), parsed AS (
    SELECT Id, list_transform(list_transform(written, lambda area: translate(area, ', ', '.')), lambda area: CASE
        WHEN regexp_full_match(area, '[\s\v]*-?(\d+\.?\d*|\.\d+)') AND abs(try_cast(area AS DOUBLE)) < 2 ** 63
        THEN try_cast(area AS DOUBLE)
    END) AS areas
    FROM found
)
SELECT Id, areas[1] AS extracted_area, areas[2] AS extracted_area_d, areas[3] AS extracted_area_first FROM parsed
