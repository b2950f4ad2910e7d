SELECT
    coalesce(Source, '') AS Source,
    count(*) AS listings,
    count(*) FILTER (Id IN (SELECT Id FROM build_base_listings)) AS eligible,
    count(*) FILTER (outcome = 'repost') AS reposts,
    count(*) FILTER (Id IN (SELECT Id FROM report_missing_area)) AS missing_area,
    count(*) FILTER (outcome = 'kept') AS kept,
    count(*) FILTER (outcome = 'kept' AND Currency IS DISTINCT FROM 'CZK') AS kept_not_czk,
    count(*) FILTER (outcome = 'kept') / count(*) AS kept_share
FROM (SELECT DISTINCT Id, Source, Currency FROM standardize_listings) JOIN explain_listing_outcomes USING (Id)
GROUP BY 1
