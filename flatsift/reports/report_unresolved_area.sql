SELECT
    Id, Title, round(extracted_area_d)::BIGINT AS livingArea,
    Description, propertyType, extracted_area, extracted_area_d
FROM area_evidence ANTI JOIN fill_missing_area USING (Id)
WHERE propertyType = 'apartment'
ORDER BY extracted_area NULLS LAST, Id
