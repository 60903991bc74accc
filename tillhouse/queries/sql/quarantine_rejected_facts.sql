WITH days(fact_name, row_id, order_id, column_name, moment, last_year) AS (
    SELECT 'fact_orders_batch', order_id, order_id, 'order_date_key', transaction_date, 2025 FROM core_orders_batch
    UNION ALL
    SELECT 'fact_orders_batch', order_id, order_id, 'estimated_arrival_date_key', estimated_arrival, 2025
    FROM core_orders_batch
    UNION ALL
    SELECT 'fact_sales_batch', line_item_id, order_id, 'order_date_key', transaction_date, 2025
    FROM core_line_items_batch JOIN core_orders_batch USING (order_id)
    UNION ALL
    SELECT 'fact_campaign_response', order_id, order_id, 'transaction_date_key', transaction_date, 2035
    FROM core_orders_weekly WHERE campaign_id IS NOT NULL
), amounts(fact_name, row_id, order_id, column_name, amount) AS (
    SELECT 'fact_sales_batch', line_item_id, order_id, 'sale_amount', quantity * price::DECIMAL(24, 2)
    FROM core_line_items_batch
    UNION ALL
    SELECT 'fact_sales_weekly', line_item_id, order_id, 'sale_amount', quantity * price::DECIMAL(24, 2)
    FROM core_line_items_weekly JOIN core_orders_weekly USING (order_id) WHERE transaction_date IS NOT NULL
    UNION ALL
    SELECT 'fact_campaign_response', order_id, order_id, 'order_total_amount', order_total
    FROM core_orders_weekly JOIN order_totals USING (order_id) WHERE campaign_id IS NOT NULL
)
SELECT fact_name, row_id, order_id, column_name, 'outside_calendar' AS reason,
       strftime(moment, '%Y%m%d')::INTEGER AS rejected_date_key, NULL::DECIMAL(38, 2) AS rejected_amount
FROM days WHERE year(moment) NOT BETWEEN 2019 AND last_year
UNION ALL
SELECT fact_name, row_id, order_id, column_name, 'overflow', NULL, amount FROM amounts WHERE amount >= 100000000
