WITH prices AS (
    SELECT Region, offerType, "year", median(PricePerM2::DOUBLE) AS median_unit_price FROM clean_apartments GROUP BY ALL
)
SELECT
    p.*,
    p.median_unit_price / p0.median_unit_price AS price_ratio,
    w.wage / w0.wage AS wage_ratio,
    price_ratio / wage_ratio AS price_to_wage_growth,
    (SELECT avg(Inflation) FROM build_inflation_table i WHERE i."Year" = p."year") AS mean_inflation
FROM prices p
LEFT JOIN prices p0 ON p0.Region = p.Region AND p0.offerType = p.offerType AND p0."year" = p."year" - 1
LEFT JOIN yearly_wages w ON w.Region = p.Region AND w."year" = p."year"
LEFT JOIN yearly_wages w0 ON w0.Region = p.Region AND w0."year" = p."year" - 1
