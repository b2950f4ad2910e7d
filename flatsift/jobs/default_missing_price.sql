SELECT r.* REPLACE (coalesce(s.Price, 0)::VARCHAR AS data_pricetotal)
FROM raw_listings r JOIN (SELECT DISTINCT Id, Price FROM standardize_listings) s ON s.Id = r.id
