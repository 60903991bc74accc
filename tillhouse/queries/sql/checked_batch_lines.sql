WITH priced AS (
    SELECT _ord, trim(r.order_id, $white_space) AS order_id, quantity_batch AS quantity, a.price
    FROM ops_order_item_prices_raw r
    JOIN clean_line_amounts a USING (_ord)
    LEFT JOIN read_numbers ON text = r.quantity
    WHERE price_positive
      AND coalesce(size, TRY_CAST(regexp_extract(trim(r.quantity, $white_space), '^\d+') AS DOUBLE)) >= 1
), prices AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _ord) - 1 AS place FROM priced
), goods AS (
    SELECT order_id, trim(r.product_id, $white_space) AS product_id,
           row_number() OVER (PARTITION BY order_id ORDER BY _ord) - 1 AS place
    FROM ops_order_item_products_raw r
    WHERE lower(trim(r.product_id, $white_space)) <> 'nan'
), paired AS (
    SELECT order_id || '_item_' || place AS line_item_id, order_id, product_id, quantity, price,
           order_id IN (SELECT order_id FROM core_orders_batch) AS has_order,
           product_id IN (SELECT product_id FROM core_products) AS has_product
    FROM prices JOIN goods USING (order_id, place)
)
SELECT *, length(line_item_id) > 255 OR quantity IS NULL OR price IS NULL OR NOT (has_order AND has_product) AS rejected
FROM paired
