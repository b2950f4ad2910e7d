SELECT
    Id,
    replace(Title, chr(160), ' ') AS Title,
    replace(Description, chr(160), ' ') AS Description,
    propertyType,
    extracted_area,
    extracted_area_d,
    extracted_area_first
FROM dedupe_listings JOIN extract_text_areas USING (Id)
