WITH copies(table_name, id_value, _ord, content) AS (
    SELECT 'biz_products_raw', product_id, _ord, [product_name, product_type, price] FROM biz_products_raw
    UNION ALL
    SELECT 'cust_user_profiles_raw', user_id, _ord,
           [name, gender, birthdate, street, city, state, country, device_address, creation_date, user_type]
    FROM cust_user_profiles_raw
    UNION ALL
    SELECT 'mkt_campaigns_raw', campaign_id, _ord, [campaign_name, campaign_description, discount]
    FROM mkt_campaigns_raw
    UNION ALL
    SELECT 'ops_orders_raw', order_id, _ord, [user_id, estimated_arrival, transaction_date] FROM ops_orders_raw
)
SELECT table_name, id_value, count(*) AS copies, count(DISTINCT content) AS versions,
       min(_ord) AS first_ord, max(_ord) AS last_ord
FROM copies
WHERE id_value IS NOT NULL
GROUP BY table_name, id_value
HAVING count(*) > 1
