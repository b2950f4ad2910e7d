WITH versions AS (
    SELECT Id, o.Price AS old_price, n.Price AS new_price, o.fields AS old_fields, n.fields AS new_fields
    FROM (SELECT Id, Price, to_json(c) AS fields FROM clean_listings c) o
    FULL JOIN (SELECT Id, Price, to_json(r) AS fields FROM refresh_clean_listings r) n USING (Id)
)
SELECT
    Id,
    CASE WHEN old_fields IS NULL THEN 'added' WHEN new_fields IS NULL THEN 'removed' ELSE 'changed' END AS change,
    CASE WHEN change = 'changed' THEN array_to_string(list_filter(
        json_keys(old_fields), lambda name: json_extract(old_fields, name) <> json_extract(new_fields, name)
    ), ',') END AS changed_columns,
    old_price,
    new_price
FROM versions
WHERE old_fields IS DISTINCT FROM new_fields
