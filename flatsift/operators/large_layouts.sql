-- Whether the title holds one of the fragments that name a large or atypical apartment; null without a title.
SELECT Id, bool_or(contains(replace(Title, chr(160), ' '), fragment)) AS is_large
FROM (
    SELECT Id, Title, unnest(['4+kk', '5+kk', '6+kk', '4+1', '5+1', '6+1', '6 pokojů', 'atypick']) AS fragment
    FROM dedupe_listings
)
GROUP BY Id
