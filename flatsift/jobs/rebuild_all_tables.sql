SELECT 'main_table' AS table_name, count(*) AS row_count, 18 AS column_count, count(DISTINCT Region) AS regions
FROM clean_listings
UNION ALL SELECT 'salary_table', count(*), 3, count(DISTINCT Region) FROM build_salary_table
UNION ALL SELECT 'InflationRate_Table', count(*), 5, NULL FROM build_inflation_table
