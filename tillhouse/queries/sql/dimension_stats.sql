SELECT 'dim_product' AS dimension, count(*) AS row_count, min(product_key) AS min_key,
       max(product_key) AS max_key, count(DISTINCT product_type) AS distinct_values,
       avg(price)::DOUBLE AS mean_value, min(price) AS min_price, max(price) AS max_price
FROM dim_product
UNION ALL
SELECT 'dim_user', count(*), min(user_key), max(user_key), count(DISTINCT city), NULL, NULL, NULL
FROM dim_user
UNION ALL
SELECT 'dim_merchant', count(*), min(merchant_key), max(merchant_key), count(DISTINCT country), NULL, NULL, NULL
FROM dim_merchant
UNION ALL
SELECT 'dim_staff', count(*), min(staff_key), max(staff_key), count(DISTINCT job_level), NULL, NULL, NULL
FROM dim_staff
UNION ALL
SELECT 'dim_campaign', count(*), min(campaign_key), max(campaign_key), NULL, avg(discount), NULL, NULL
FROM dim_campaign
