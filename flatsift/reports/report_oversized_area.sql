SELECT Id, Title, area_before AS livingArea, extracted_area_d, Description, propertyType
FROM area_evidence JOIN repair_apartment_area USING (Id)
WHERE oversized
ORDER BY area_before, Id
