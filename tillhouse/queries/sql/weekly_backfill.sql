WITH per_order AS (
    SELECT transaction_date::DATE AS day, order_id, count(line_item_id) AS sales, sum(sale_amount) AS amount
    FROM core_orders_weekly LEFT JOIN fact_sales_weekly USING (order_id)
    GROUP BY ALL
)
SELECT window_no, start_day, end_day, order_count, if(w.status = 'skipped', 'skipped', 'complete') AS status,
       count(order_id) AS fact_orders, coalesce(sum(sales), 0)::BIGINT AS fact_sales,
       coalesce(sum(amount), 0)::DECIMAL(38, 2) AS sale_amount
FROM validate_weekly_windows w LEFT JOIN per_order ON day BETWEEN start_day AND end_day
GROUP BY ALL
