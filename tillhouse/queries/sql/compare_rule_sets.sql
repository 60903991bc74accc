WITH batch_totals AS (
    SELECT order_id, coalesce(sum(quantity * price::DECIMAL(24, 2)), 0)::DECIMAL(38, 2) AS batch_total
    FROM core_orders_batch LEFT JOIN core_line_items_batch USING (order_id)
    GROUP BY order_id
)
SELECT order_id,
       CASE WHEN w.order_id IS NULL THEN 'batch_only' WHEN b.order_id IS NULL THEN 'weekly_only'
            ELSE 'both' END AS presence,
       if(presence = 'both', list_sort(list_distinct([
           if(b.user_id IS DISTINCT FROM w.user_id, 'user_id', NULL),
           if(b.merchant_id IS DISTINCT FROM w.merchant_id, 'merchant_id', NULL),
           if(b.staff_id IS DISTINCT FROM w.staff_id, 'staff_id', NULL),
           if(b.campaign_id IS DISTINCT FROM w.campaign_id, 'campaign_id', NULL),
           if(b.transaction_date IS DISTINCT FROM w.transaction_date, 'transaction_date', NULL),
           if(b.estimated_arrival IS DISTINCT FROM w.estimated_arrival, 'estimated_arrival', NULL),
           if(b.actual_arrival IS DISTINCT FROM w.actual_arrival, 'actual_arrival', NULL),
           if(b.delay_in_days IS DISTINCT FROM w.delay_in_days, 'delay_in_days', NULL),
           if(b.is_delayed IS DISTINCT FROM w.is_delayed, 'is_delayed', NULL),
           if(b.availed IS DISTINCT FROM w.availed, 'availed', NULL)
       ])), []) AS differing_columns,
       batch_total, order_total AS weekly_total
FROM core_orders_batch b
FULL JOIN core_orders_weekly w USING (order_id)
LEFT JOIN batch_totals USING (order_id)
LEFT JOIN order_totals USING (order_id)
WHERE presence <> 'both' OR len(differing_columns) > 0 OR batch_total <> weekly_total
