SELECT row_number() OVER (ORDER BY order_id) AS order_key, order_id,
       strftime(transaction_date, '%Y%m%d')::INTEGER AS order_date_key,
       strftime(estimated_arrival, '%Y%m%d')::INTEGER AS estimated_arrival_date_key,
       user_key, merchant_key, staff_key, delay_in_days, is_delayed
FROM core_orders_batch
LEFT JOIN dim_user USING (user_id)
LEFT JOIN dim_merchant USING (merchant_id)
LEFT JOIN dim_staff USING (staff_id)
WHERE year(transaction_date) BETWEEN 2019 AND 2025
  AND (estimated_arrival IS NULL OR year(estimated_arrival) BETWEEN 2019 AND 2025)
