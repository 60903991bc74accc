SELECT count(*) AS line_items, sum(quantity)::BIGINT AS total_quantity,
       min(price) AS min_price, max(price) AS max_price, avg(price)::DOUBLE AS mean_price
FROM core_line_items_batch
