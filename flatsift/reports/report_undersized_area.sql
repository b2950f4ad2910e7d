SELECT Id, Title, area_after_oversized AS livingArea, extracted_area_first, extracted_area_d, Description, propertyType
FROM area_evidence JOIN repair_apartment_area USING (Id)
WHERE undersized
ORDER BY area_after_oversized, Id
