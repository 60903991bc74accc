SELECT DISTINCT ON (order_id) * FROM weekly_order_copies ORDER BY order_id, date_text DESC, _ord
