SELECT 'report_duplicates' AS report, count(*) AS row_count, count(DISTINCT Id) AS listings FROM report_duplicates
UNION ALL SELECT 'report_missing_area', count(*), count(DISTINCT Id) FROM report_missing_area
UNION ALL SELECT 'report_unresolved_area', count(*), count(DISTINCT Id) FROM report_unresolved_area
UNION ALL SELECT 'report_oversized_area', count(*), count(DISTINCT Id) FROM report_oversized_area
UNION ALL SELECT 'report_undersized_area', count(*), count(DISTINCT Id) FROM report_undersized_area
UNION ALL SELECT 'report_layout_mismatch', count(*), count(DISTINCT Id) FROM report_layout_mismatch
UNION ALL SELECT 'report_tiny_area', count(*), count(DISTINCT Id) FROM report_tiny_area
UNION ALL SELECT 'report_huge_apartments', count(*), count(DISTINCT Id) FROM report_huge_apartments
UNION ALL SELECT 'report_unit_prices', count(*), count(DISTINCT Id) FROM report_unit_prices
UNION ALL SELECT 'report_overpriced_sales', count(*), count(DISTINCT Id) FROM report_overpriced_sales
UNION ALL SELECT 'report_overpriced_rents', count(*), count(DISTINCT Id) FROM report_overpriced_rents
UNION ALL SELECT 'report_listings_on_date', count(*), count(DISTINCT Id) FROM report_listings_on_date
