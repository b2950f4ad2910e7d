-- The raw listings with their prices in CZK, and the rates used.
WITH rates AS (
    SELECT currency_code, cal_year, cal_month, arg_max(czk_per_unit, rate_id) AS published
    FROM exchange_rates WHERE isfinite(czk_per_unit) AND czk_per_unit > 0 GROUP BY ALL
), rated AS (
    SELECT DISTINCT Id, Price, if(coalesce(upper(trim(Currency, ' ')), '') IN ('', 'KČ', 'CZK'), 1, published) AS rate
    FROM standardize_listings
    LEFT JOIN rates
        ON currency_code = upper(trim(Currency, ' ')) AND cal_year = year("Date") AND cal_month = month("Date")
), priced AS (
    SELECT Id, rate, try_cast(round(Price::DECIMAL(19, 0) * rate::VARCHAR::DECIMAL(18, 9)) AS BIGINT) AS price_czk
    FROM rated
)
SELECT r.* REPLACE (price_czk::VARCHAR AS data_pricetotal, 'CZK' AS data_pricecurrency), rate, price_czk
FROM raw_listings r JOIN priced USING (id)
