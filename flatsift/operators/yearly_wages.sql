SELECT Region, try_cast("Year" AS INTEGER) AS "year", avg(DISTINCT try_cast(AvrSalary AS DOUBLE)) AS wage
FROM build_salary_table
WHERE regexp_full_match("Year", '\d{4}')
    AND regexp_full_match(AvrSalary, '[\s\v]*\+?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
    AND try_cast(AvrSalary AS DOUBLE) > 0
GROUP BY 1, 2
