SELECT count(*) AS orders, count(*) FILTER (is_delayed) AS delayed_orders,
       avg(100 * is_delayed::INTEGER) AS delayed_pct, avg(delay_in_days) AS mean_delay,
       max(delay_in_days) AS max_delay
FROM fact_orders_batch
