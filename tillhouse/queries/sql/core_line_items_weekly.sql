SELECT line_item_id, order_id, product_id, quantity, price FROM checked_weekly_lines WHERE len(offending) = 0
