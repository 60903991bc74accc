SELECT count(*) AS sales_rows, count(DISTINCT order_id) AS orders, sum(quantity_sold)::BIGINT AS total_quantity,
       sum(sale_amount) AS total_sales, avg(unit_price)::DOUBLE AS mean_unit_price
FROM fact_sales_batch
