SELECT count(*) AS products, count(DISTINCT product_type) AS product_types,
       min(price) AS min_price, max(price) AS max_price, avg(price)::DOUBLE AS mean_price
FROM core_products
