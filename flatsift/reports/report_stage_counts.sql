SELECT 'raw' AS step, count(*) AS row_count FROM raw_listings
UNION ALL SELECT 'recent', count(*) FROM standardize_listings WHERE "Date" >= DATE '2019-01-01'
UNION ALL SELECT 'base', count(*) FROM build_base_listings
UNION ALL SELECT 'duplicates', count(*) FROM report_duplicates
UNION ALL SELECT 'deduplicated', count(*) FROM dedupe_listings
UNION ALL SELECT 'missing_area', count(*) FROM report_missing_area
UNION ALL SELECT 'missing_after_title', count(*) FROM report_missing_area
    WHERE Id NOT IN (SELECT Id FROM fill_missing_area WHERE area_origin = 'title')
UNION ALL SELECT 'no_area', count(*) FROM dedupe_listings ANTI JOIN fill_missing_area USING (Id)
UNION ALL SELECT 'oversized', count(*) FROM repair_apartment_area WHERE oversized
UNION ALL SELECT 'undersized', count(*) FROM repair_apartment_area WHERE undersized
UNION ALL SELECT 'layout', count(*) FROM repair_apartment_area WHERE layout
UNION ALL SELECT 'tiny', count(*) FROM report_tiny_area
UNION ALL SELECT 'huge', count(*) FROM report_huge_apartments
UNION ALL SELECT 'overpriced_sale', count(*) FROM report_overpriced_sales
UNION ALL SELECT 'overpriced_rent', count(*) FROM report_overpriced_rents
UNION ALL SELECT 'final', count(*) FROM clean_listings
