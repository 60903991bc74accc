WITH sizes(table_name, row_count, candidates) AS (
    SELECT 'core_users', count(*), NULL FROM core_users
    UNION ALL SELECT 'core_products', count(*), NULL FROM core_products
    UNION ALL SELECT 'core_merchants', count(*), NULL FROM core_merchants
    UNION ALL SELECT 'core_staff', count(*), NULL FROM core_staff
    UNION ALL SELECT 'core_campaigns', count(*), NULL FROM core_campaigns
    UNION ALL SELECT 'core_orders', count(*) FILTER (NOT rejected), count(*) FROM checked_batch_orders
    UNION ALL SELECT 'core_line_items', count(*) FILTER (NOT rejected), count(*) FROM checked_batch_lines
    UNION ALL SELECT 'dim_user', count(*), NULL FROM dim_user
    UNION ALL SELECT 'dim_product', count(*), NULL FROM dim_product
    UNION ALL SELECT 'dim_merchant', count(*), NULL FROM dim_merchant
    UNION ALL SELECT 'dim_staff', count(*), NULL FROM dim_staff
    UNION ALL SELECT 'dim_campaign', count(*), NULL FROM dim_campaign
    UNION ALL SELECT 'dim_date', count(*), NULL FROM calendar_days WHERE year(date) <= 2025
    UNION ALL SELECT 'fact_orders', count(*), (SELECT count(*) FROM core_orders_batch) FROM fact_orders_batch
    UNION ALL SELECT 'fact_sales', count(*), (SELECT count(*) FROM core_line_items_batch) FROM fact_sales_batch
), set_aside AS (
    SELECT table_name, count(DISTINCT _ord) AS rejects FROM quarantine_rejected_rows GROUP BY table_name
)
SELECT if(starts_with(table_name, 'core'), 'ods', 'dw') AS layer, table_name, row_count,
       coalesce(candidates - row_count, rejects, 0) AS rejected_rows
FROM sizes LEFT JOIN set_aside USING (table_name)
