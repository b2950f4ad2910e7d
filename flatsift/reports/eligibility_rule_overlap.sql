WITH conditions AS (
    SELECT unnest(['bad_date', 'too_old', 'offer_or_price', 'property_type', 'description', 'location']) AS rule_name
)
SELECT
    rule_name,
    (SELECT count(*) FROM screened_listings WHERE list_contains(failures, rule_name)) AS failing_rows,
    (SELECT count(*) FROM screened_listings WHERE failures = [rule_name]) AS failing_only_this
FROM conditions
