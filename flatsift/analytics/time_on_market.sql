WITH dated AS (
    SELECT id, withdrawn, (changed_at AT TIME ZONE 'UTC')::DATE AS changed_on FROM price_events
), spells AS (
    SELECT
        Region,
        offerType,
        min(changed_on) AS withdrawn_on,
        coalesce(min(changed_on), (SELECT max(changed_on) FROM dated)) - "Date" AS days_up
    FROM clean_listings c LEFT JOIN dated d ON d.id = c.Id AND withdrawn AND changed_on >= "Date"
    GROUP BY c.Id, Region, offerType, "Date"
), steps AS (
    SELECT
        Region,
        offerType,
        days_up,
        count(*) AS ended,
        count(withdrawn_on) AS gone,
        1 - count(withdrawn_on) / sum(count(*)) OVER (PARTITION BY Region, offerType ORDER BY days_up DESC) AS staying
    FROM spells
    WHERE days_up >= 0
    GROUP BY Region, offerType, days_up
)
SELECT
    Region,
    offerType,
    sum(ended)::BIGINT AS listings,
    sum(gone)::BIGINT AS withdrawn,
    product(if(days_up <= 30, staying, 1)) AS listed_after_30,
    product(if(days_up <= 90, staying, 1)) AS listed_after_90,
    product(if(days_up <= 180, staying, 1)) AS listed_after_180
FROM steps
GROUP BY Region, offerType
