WITH steps AS (
    SELECT Source, "Date", lead("Date") OVER (PARTITION BY Source ORDER BY "Date") AS next_day
    FROM standardize_listings
    WHERE "Date" >= DATE '2019-01-01' AND Source <> ''
)
SELECT Source, "Date" + 1 AS gap_start, next_day - 1 AS gap_end, (next_day - "Date" - 1)::INTEGER AS gap_days
FROM steps
WHERE next_day - "Date" > 3
