WITH prices AS (
    SELECT trim(order_id, $white_space) AS id, count(*) AS n FROM ops_order_item_prices_raw GROUP BY 1
), goods AS (
    SELECT trim(order_id, $white_space) AS id, count(*) AS n FROM ops_order_item_products_raw GROUP BY 1
), headers AS (
    SELECT DISTINCT trim(order_id, $white_space) AS header_id FROM ops_orders_raw
)
SELECT id AS order_id, coalesce(prices.n, 0) AS price_rows, coalesce(goods.n, 0) AS product_rows,
       header_id IS NOT NULL AS has_order
FROM prices FULL JOIN goods USING (id) LEFT JOIN headers ON header_id = id
WHERE id <> '' AND prices.n IS DISTINCT FROM goods.n
