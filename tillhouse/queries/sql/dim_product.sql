SELECT row_number() OVER (ORDER BY product_id) AS product_key, * FROM core_products
