SELECT product_id, p.price AS list_price, count(*) AS line_items,
       count(*) FILTER (l.price < p.price) AS lines_below, count(*) FILTER (l.price > p.price) AS lines_above,
       sum(quantity * (l.price - p.price)::DECIMAL(24, 2)) AS price_gap
FROM core_line_items_batch l JOIN core_products p USING (product_id)
GROUP BY product_id, p.price
