WITH calendar AS (
    SELECT Region, offerType, min("Date") + unnest(range(max("Date") - min("Date") + 1))::INTEGER AS "day"
    FROM clean_apartments
    GROUP BY Region, offerType
)
SELECT Region, offerType, "day", count(*) AS listings, sum(Price) / sum(livingArea) AS unit_price
FROM calendar JOIN clean_apartments USING (Region, offerType)
WHERE "Date" BETWEEN "day" - 89 AND "day"
GROUP BY ALL
