SELECT 'staging' AS layer, 'ops_orders_raw' AS table_name, count(*) AS row_count FROM ops_orders_raw
UNION ALL SELECT 'ods', 'core_orders', count(*) FROM core_orders_weekly
UNION ALL SELECT 'ods', 'core_line_items', count(*) FROM core_line_items_weekly
UNION ALL SELECT 'dw', 'fact_orders', count(*) FROM fact_orders_weekly
UNION ALL SELECT 'dw', 'fact_sales', count(*) FROM fact_sales_weekly
