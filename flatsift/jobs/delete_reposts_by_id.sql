SELECT * FROM build_base_listings ANTI JOIN report_duplicates USING (Id)
