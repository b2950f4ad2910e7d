SELECT Id, Title, area_after_undersized AS livingArea, extracted_area_d, Description, propertyType
FROM area_evidence JOIN repair_apartment_area USING (Id)
WHERE layout
ORDER BY area_after_undersized, Id
