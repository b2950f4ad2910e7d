WITH edits AS (
    SELECT e.id, (e.changed_at AT TIME ZONE 'UTC')::DATE AS edited_on, price AS asked,
        data_offertype, data_pricecurrency
    FROM price_events e JOIN listing_changes USING (change_id)
    WHERE price >= if(data_offertype = 'rent', 1000, 500000)
), lowest_prices AS (
    SELECT Region, offerType, year("Date")::INTEGER AS "year", Price, min(asked) AS lowest
    FROM clean_listings c
    LEFT JOIN edits e ON e.id = c.Id AND edited_on >= "Date" AND data_offertype = offerType
        AND regexp_replace(upper(trim(coalesce(data_pricecurrency, ''), ' ')), '^(KČ)?$', 'CZK')
            = regexp_replace(upper(trim(coalesce(Currency, ''), ' ')), '^(KČ)?$', 'CZK')
    GROUP BY c.Id, Region, offerType, "Date", Price
)
SELECT
    Region,
    offerType,
    "year",
    count(*) AS listings,
    count(*) FILTER (lowest < Price) / count(*) AS cut_share,
    median(1 - lowest / Price) FILTER (lowest < Price) AS median_cut
FROM lowest_prices
GROUP BY ALL
