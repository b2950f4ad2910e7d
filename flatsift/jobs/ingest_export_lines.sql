-- Numbers are cut out of the line by name, because reading them as JSON would reformat them.
WITH parsed AS (
    SELECT line_id, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS advert
    FROM export_lines
), checked AS (
    SELECT
        line_id,
        CASE WHEN advert IS NULL THEN 'malformed' WHEN (advert ->> '$.id') <> '' THEN 'ok' ELSE 'no_id' END AS status,
        CASE WHEN status = 'ok' THEN advert END AS line
    FROM parsed
)
SELECT
    line_id,
    status,
    line ->> '$.id' AS id,
    line ->> '$.createdAt' AS createdat,
    line ->> '$.data.title' AS data_title,
    line ->> '$.data.description' AS data_description,
    line ->> '$.data.arrangement' AS data_arrangement,
    line ->> '$.data.offerType' AS data_offertype,
    line ->> '$.data.type' AS data_type,
    coalesce(nullif(regexp_extract(line, '"priceTotal":\s*(-?\d[\d.eE+-]*)', 1), ''), line ->> '$.data.priceTotal')
        AS data_pricetotal,
    line ->> '$.data.priceCurrency' AS data_pricecurrency,
    coalesce(nullif(regexp_extract(line, '"livingArea":\s*(-?\d[\d.eE+-]*)', 1), ''), line ->> '$.data.livingArea')
        AS data_livingarea,
    line ->> '$.data.url' AS data_url,
    coalesce(
        nullif(regexp_extract(line, '"coordinates":\s*\[\s*(-?\d[\d.eE+-]*)', 1), ''),
        line ->> '$.googleGeometry.location.coordinates[0]'
    ) AS googlegeometry_location_coordinates_0,
    coalesce(
        nullif(regexp_extract(line, '"coordinates":\s*\[\s*(?:"[^"]*"|[^",\]]*),\s*(-?\d[\d.eE+-]*)', 1), ''),
        line ->> '$.googleGeometry.location.coordinates[1]'
    ) AS googlegeometry_location_coordinates_1,
    line ->> '$.data.address' AS data_address,
    line ->> '$.data.city' AS data_city,
    line ->> '$.data.district' AS data_district
FROM checked
