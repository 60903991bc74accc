SELECT order_id, count(line_item_id) AS line_items, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(quantity * price::DECIMAL(24, 2)), 0)::DECIMAL(38, 2) AS order_total
FROM core_orders_weekly LEFT JOIN core_line_items_weekly USING (order_id)
GROUP BY order_id
