WITH findings AS (
    SELECT price * quantity::DECIMAL(24, 0) AS amount, unnest([
        if(length(line_item_id) > 255, ['line_item_id', 'too_long'], NULL),
        CASE WHEN length(order_id) > 255 THEN ['order_id', 'too_long']
             WHEN NOT has_order THEN ['order_id', 'unknown_parent'] END,
        CASE WHEN length(product_id) > 255 THEN ['product_id', 'too_long']
             WHEN NOT has_product THEN ['product_id', 'unknown_parent'] END,
        if(quantity IS NULL, ['quantity', 'overflow'], NULL),
        if(price IS NULL, ['price', 'overflow'], NULL)
    ]) AS finding
    FROM checked_batch_lines
)
SELECT finding[1] AS column_name, finding[2] AS reason, count(*) AS line_items,
       coalesce(sum(amount), 0)::DECIMAL(38, 2) AS amount
FROM findings
WHERE finding IS NOT NULL
GROUP BY 1, 2
