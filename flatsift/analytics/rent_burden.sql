SELECT
    Region,
    "year",
    count(*) AS listings,
    median(Price::DOUBLE) AS median_rent,
    wage,
    median(Price::DOUBLE) / wage AS burden,
    sum((10 * Price <= 3 * wage)::INTEGER)::BIGINT AS affordable,
    median(livingArea::DOUBLE) FILTER (10 * Price <= 3 * wage) AS affordable_median_area
FROM clean_apartments LEFT JOIN yearly_wages USING (Region, "year")
WHERE offerType = 'rent'
GROUP BY Region, "year", wage
