WITH stages (stage_no, stage, row_count, area_sum) AS (
    SELECT 1, 'build_base_listings', count(*), sum(livingArea) FROM build_base_listings
    UNION ALL SELECT 2, 'dedupe_listings', count(*), sum(livingArea) FROM dedupe_listings
    UNION ALL SELECT 3, 'fill_missing_area', count(*), sum(livingArea) FROM fill_missing_area
    UNION ALL SELECT 4, 'repair_apartment_area', count(*), sum(livingArea) FROM repair_apartment_area
    UNION ALL SELECT 5, 'clean_listings', count(*), sum(livingArea) FROM clean_listings
)
SELECT * REPLACE (try_cast(coalesce(area_sum, 0) AS BIGINT) AS area_sum), if(stage_no <= 3, 1, 2) AS run_no
FROM stages
