WITH banded AS (
    SELECT *,
        CASE WHEN livingArea < 40 THEN 0 WHEN livingArea < 60 THEN 1 WHEN livingArea < 90 THEN 2 ELSE 3 END AS band
    FROM clean_apartments
), basket AS (
    SELECT offerType, Region, band, count(*) AS weight, median(PricePerM2::DOUBLE) AS base
    FROM banded WHERE "year" = 2019 GROUP BY ALL
), quarters AS (
    SELECT offerType, Region, band, date_trunc('quarter', "Date")::DATE AS "quarter", count(*) AS n,
        median(PricePerM2::DOUBLE) AS middle
    FROM banded GROUP BY ALL
)
SELECT
    offerType,
    "quarter",
    count(*) AS strata,
    sum(n)::BIGINT AS listings,
    100 * sum(weight * middle) / sum(weight * base) AS price_index
FROM quarters JOIN basket USING (offerType, Region, band)
GROUP BY ALL
