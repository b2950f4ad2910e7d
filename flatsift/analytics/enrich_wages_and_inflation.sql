SELECT
    l.Id,
    l."Date",
    l.Region,
    l.Price,
    w.wage,
    i.InflationIndex,
    l.Price / i.InflationIndex AS real_price,
    l.PricePerM2 / i.InflationIndex AS real_unit_price,
    l.Price / w.wage AS price_in_wages
FROM clean_listings l
LEFT JOIN yearly_wages w ON w.Region = l.Region AND w."year" = year(l."Date")
LEFT JOIN build_inflation_table i ON i."Year" = year(l."Date") AND i."Month" = month(l."Date") AND i.InflationIndex > 0
