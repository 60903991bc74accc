SELECT count(*) AS orders, count(DISTINCT user_id) AS users, min(transaction_date) AS first_order_at,
       max(transaction_date) AS last_order_at, count(*) FILTER (is_delayed) AS delayed_orders,
       avg(100 * is_delayed::INTEGER) AS delayed_pct, avg(delay_in_days) AS mean_delay
FROM core_orders_batch
