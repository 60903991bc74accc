SELECT country, user_type, gender, count(DISTINCT user_key) AS buyers, count(DISTINCT order_id) AS orders,
       sum(sale_amount) AS revenue
FROM fact_sales_weekly LEFT JOIN dim_user USING (user_key)
GROUP BY country, user_type, gender
