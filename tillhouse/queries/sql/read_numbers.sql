-- Every text in staging that is a number once its symbols are gone.
WITH texts AS (
    SELECT translate(price, '$,₱', '') AS text FROM biz_products_raw
    UNION SELECT translate(price, '$,₱', '') FROM ops_order_item_prices_raw
    UNION SELECT quantity FROM ops_order_item_prices_raw
    UNION SELECT delay_in_days FROM ops_order_delays_raw
    UNION SELECT availed FROM mkt_campaign_transactions_raw
    UNION SELECT replace(discount, '%', '') FROM mkt_campaigns_raw
)
SELECT text, TRY_CAST(bare AS DOUBLE) AS size,
       TRY_CAST(round(TRY_CAST(bare AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2)) AS cents,
       TRY_CAST(trunc(TRY_CAST(bare AS DOUBLE)) AS INTEGER) AS whole
FROM (SELECT text, trim(text, $white_space) AS bare FROM texts)
WHERE regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
