WITH sales AS (
    SELECT user_key, order_id, sale_amount, make_date(order_date_key // 10000, order_date_key // 100 % 100, 1) AS month
    FROM fact_sales_weekly
    WHERE user_key IS NOT NULL AND order_date_key IS NOT NULL
), buyers AS (
    SELECT user_key, min(month) AS cohort_month, count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM sales GROUP BY user_key
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since, cohort_size,
       count(DISTINCT user_key) AS active_buyers, count(DISTINCT order_id) AS orders,
       active_buyers / cohort_size AS retention, sum(sale_amount)::DECIMAL(38, 2) AS revenue
FROM sales JOIN buyers USING (user_key)
GROUP BY 1, 2, 3
