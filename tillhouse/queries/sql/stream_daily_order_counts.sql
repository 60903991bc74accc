SELECT iso_day AS order_day, count(*) AS order_rows, count(DISTINCT nullif(order_id, '')) AS distinct_orders,
       max(_ingested_at) AS last_ingested_at
FROM ops_orders_raw JOIN parse_order_dates USING (_ord)
GROUP BY iso_day
