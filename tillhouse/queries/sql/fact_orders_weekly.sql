SELECT row_number() OVER (ORDER BY order_id) AS order_key, order_id, placed.date_key AS order_date_key,
       due.date_key AS estimated_arrival_date_key, user_key, merchant_key, staff_key, delay_in_days, is_delayed
FROM core_orders_weekly
LEFT JOIN calendar_days placed ON placed.date = transaction_date::DATE
LEFT JOIN calendar_days due ON due.date = estimated_arrival::DATE
LEFT JOIN dim_user USING (user_id)
LEFT JOIN dim_merchant USING (merchant_id)
LEFT JOIN dim_staff USING (staff_id)
WHERE transaction_date IS NOT NULL
