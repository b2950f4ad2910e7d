WITH days AS (
    SELECT calculated, "Date", count(DISTINCT Id) AS n,
        "Date" - lag("Date") OVER (PARTITION BY calculated ORDER BY "Date") AS pause
    FROM numbered_reposts
    GROUP BY calculated, "Date"
), numbered AS (
    SELECT *, count(*) FILTER (pause > 30) OVER (PARTITION BY calculated ORDER BY "Date") AS session_no FROM days
)
SELECT calculated, min("Date") AS first_date, max("Date") AS last_date, sum(n)::BIGINT AS listings
FROM numbered
GROUP BY calculated, session_no
