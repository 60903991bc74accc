WITH orphans(child_table, column_name, missing_id) AS (
    SELECT 'core_orders', 'user_id', user_id FROM core_orders_weekly ANTI JOIN core_users USING (user_id)
    UNION ALL
    SELECT 'core_orders', 'staff_id', staff_id FROM core_orders_weekly ANTI JOIN core_staff USING (staff_id)
    UNION ALL
    SELECT 'core_orders', 'merchant_id', merchant_id
    FROM core_orders_weekly ANTI JOIN core_merchants USING (merchant_id)
    UNION ALL
    SELECT 'core_orders', 'campaign_id', campaign_id
    FROM core_orders_weekly ANTI JOIN core_campaigns USING (campaign_id)
    UNION ALL
    SELECT 'core_line_items', 'order_id', order_id
    FROM core_line_items_weekly ANTI JOIN core_orders_weekly USING (order_id)
    UNION ALL
    SELECT 'core_line_items', 'product_id', product_id
    FROM core_line_items_weekly ANTI JOIN core_products USING (product_id)
)
SELECT *, count(*) AS child_rows FROM orphans WHERE missing_id IS NOT NULL GROUP BY 1, 2, 3
