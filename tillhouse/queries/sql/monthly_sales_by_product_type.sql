SELECT year(date)::INTEGER AS year, month(date)::INTEGER AS month, product_type,
       count(DISTINCT order_id) AS orders, sum(quantity_sold)::BIGINT AS units, sum(sale_amount) AS revenue
FROM fact_sales_batch JOIN calendar_days ON date_key = order_date_key LEFT JOIN dim_product USING (product_key)
GROUP BY 1, 2, 3
