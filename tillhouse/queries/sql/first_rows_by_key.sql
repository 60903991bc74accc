WITH members(table_name, surrogate_key, business_id, label) AS (
    SELECT 'dim_user', user_key, user_id, name FROM dim_user
    UNION ALL SELECT 'dim_product', product_key, product_id, product_name FROM dim_product
    UNION ALL SELECT 'dim_merchant', merchant_key, merchant_id, name FROM dim_merchant
    UNION ALL SELECT 'dim_staff', staff_key, staff_id, name FROM dim_staff
    UNION ALL SELECT 'dim_campaign', campaign_key, campaign_id, campaign_name FROM dim_campaign
    UNION ALL SELECT 'fact_orders', order_key, order_id, NULL FROM fact_orders_batch
    UNION ALL SELECT 'fact_sales', sales_key, line_item_id, NULL FROM fact_sales_batch
)
SELECT * FROM members WHERE surrogate_key <= if(starts_with(table_name, 'dim'), 10, 5)
