WITH named AS (
    SELECT *, order_id || '_item_' || (row_number() OVER (PARTITION BY order_id ORDER BY staged_id, place) - 1)
              AS line_item_id
    FROM ranked_line_pairs
    WHERE staged_id <> '' AND staged_id IN (
        SELECT order_id FROM ops_orders_raw JOIN parse_order_dates USING (_ord) WHERE iso_day IS NOT NULL)
)
SELECT _ord, line_item_id, order_id, product_id, quantity, price,
       list_distinct([
           if(length(line_item_id) > 255, 'line_item_id', NULL), if(length(order_id) > 255, 'order_id', NULL),
           if(length(product_id) > 255, 'product_id', NULL), if(quantity IS NULL, 'quantity', NULL),
           if(price IS NULL, 'price', NULL)
       ]) AS offending
FROM named
WHERE price_positive
