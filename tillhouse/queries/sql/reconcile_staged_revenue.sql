WITH traced AS (
    SELECT _source_file AS source_file, quantity_weekly * a.price::DECIMAL(24, 2) AS value,
           CASE WHEN NOT coalesce(r.order_id <> '' AND r.order_id IN (
                        SELECT order_id FROM ops_orders_raw JOIN parse_order_dates USING (_ord)
                        WHERE iso_day IS NOT NULL), false) THEN 'no_staged_order'
                WHEN NOT price_positive THEN 'bad_price'
                WHEN len(offending) > 0 THEN 'rejected_line'
                WHEN o.order_id IS NULL THEN 'no_core_order'
                WHEN o.transaction_date IS NULL THEN 'undated_order'
                WHEN f.line_item_id IS NULL THEN 'rejected_fact'
                ELSE 'loaded' END AS outcome
    FROM ops_order_item_prices_raw r
    JOIN clean_line_amounts a USING (_ord)
    LEFT JOIN checked_weekly_lines l USING (_ord)
    LEFT JOIN core_orders_weekly o ON o.order_id = l.order_id
    LEFT JOIN fact_sales_weekly f ON f.line_item_id = l.line_item_id
)
SELECT source_file, outcome, count(*) AS price_rows, count(*) - count(value) AS unvalued_rows,
       coalesce(sum(value), 0)::DECIMAL(38, 2) AS amount
FROM traced
GROUP BY ALL
