SELECT (row_number() OVER (ORDER BY count(*) DESC, product_type NULLS LAST))::INTEGER AS position,
       product_type, count(*) AS products
FROM dim_product
GROUP BY product_type
QUALIFY position <= 10
