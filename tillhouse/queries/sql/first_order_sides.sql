-- The first merchant row and the first campaign row of each order id, as written.
WITH sellers AS (
    SELECT DISTINCT ON (order_id) * FROM ent_order_merchants_raw ORDER BY order_id, _ord
), offers AS (
    SELECT DISTINCT ON (order_id) * FROM mkt_campaign_transactions_raw ORDER BY order_id, _ord
)
SELECT order_id AS side_id, trim(merchant_id, $white_space) AS merchant,
       trim(staff_id, $white_space) AS staff, trim(campaign_id, $white_space) AS campaign,
       CASE WHEN offers._ord IS NOT NULL THEN coalesce(size, 0) END AS uptake
FROM sellers FULL JOIN offers USING (order_id) LEFT JOIN read_numbers ON text = availed
