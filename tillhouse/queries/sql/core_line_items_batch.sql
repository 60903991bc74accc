SELECT line_item_id, order_id, product_id, quantity, price FROM checked_batch_lines WHERE NOT rejected
