SELECT row_number() OVER (ORDER BY load_no, line_item_id) AS sales_key, line_item_id, order_id,
       date_key AS order_date_key, user_key, product_key, merchant_key, staff_key, campaign_key,
       quantity AS quantity_sold, l.price AS unit_price,
       (quantity * l.price::DECIMAL(24, 2))::DECIMAL(10, 2) AS sale_amount, load_no
FROM core_line_items_weekly l
JOIN insert_new_orders USING (order_id)
LEFT JOIN calendar_days ON date = transaction_date::DATE
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_user USING (user_id)
LEFT JOIN dim_merchant USING (merchant_id)
LEFT JOIN dim_staff USING (staff_id)
LEFT JOIN dim_campaign USING (campaign_id)
WHERE transaction_date IS NOT NULL AND quantity * l.price::DECIMAL(24, 2) < 100000000
