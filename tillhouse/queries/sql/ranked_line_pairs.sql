-- Each staged price with its rank in its order, as written, and the product of the same rank.
WITH prices AS (
    SELECT _ord, order_id,
           row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at, price NULLS LAST, _ord) AS place
    FROM ops_order_item_prices_raw
), goods AS (
    SELECT order_id, trim(product_id, $white_space) AS product,
           row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at, product_id NULLS LAST, _ord) AS place
    FROM ops_order_item_products_raw
)
SELECT _ord, prices.order_id AS staged_id, trim(prices.order_id, $white_space) AS order_id, place,
       CASE WHEN product NOT IN ('nan', 'None', 'none', '') THEN product END AS product_id,
       quantity_weekly AS quantity, price, price_positive
FROM prices JOIN clean_line_amounts USING (_ord) LEFT JOIN goods USING (order_id, place)
