WITH frequencies AS (
    SELECT column_name, cell, count(*) AS n
    FROM raw_listings UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT
    column_name,
    sum(n)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_rows,
    coalesce(sum(n) FILTER (trim(cell, ' ') = ''), 0)::BIGINT AS blank_rows,
    count(cell) AS distinct_values,
    max(length(cell))::INTEGER AS max_length,
    first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_rows
FROM frequencies
GROUP BY column_name
