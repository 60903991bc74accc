SELECT _ord, order_id, user_id, transaction_date, iso_day AS order_day
FROM ops_orders_raw JOIN parse_order_dates USING (_ord)
WHERE iso_day BETWEEN DATE '2024-11-01' AND DATE '2024-11-30'
