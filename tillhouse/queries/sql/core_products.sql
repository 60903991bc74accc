SELECT product_id, product_name, product_type, price FROM product_outcomes WHERE outcome = 'kept'
