SELECT
    try_cast(date_text AS DATE) AS "Date",
    cal_year AS "Year",
    cal_month AS "Month",
    inflation AS Inflation,
    inflationindex AS InflationIndex
FROM raw_inflation
WHERE regexp_full_match(date_text, '\d{4}-\d\d?-\d\d?') AND try_cast(date_text AS DATE) IS NOT NULL
ORDER BY "Date"
