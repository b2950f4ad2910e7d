WITH verdicts AS (
    SELECT DISTINCT Id, offerType, Price, CASE
        WHEN Description IS NULL THEN 'no_description'
        -- The ways in which portals write "room to let".
        WHEN regexp_matches(lower(Description), 'pronájem pokoj|pronájem, pokoj|pronájem,pokoj|pronájem - pokoj')
            THEN 'room_phrase'
        WHEN contains(lower(Description), 'pokoj') THEN 'word_only'
        ELSE 'clear'
    END AS verdict
    FROM screened_listings
    WHERE len(failures) = 0 OR failures = ['description']
)
SELECT
    offerType,
    verdict,
    count(*) AS listings,
    count(*) / sum(count(*)) OVER (PARTITION BY offerType) AS "share",
    median(Price::DOUBLE) AS median_price
FROM verdicts
GROUP BY offerType, verdict
