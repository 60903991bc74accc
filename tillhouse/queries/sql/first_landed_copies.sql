WITH loads AS (
    SELECT * FROM weekly_order_copies
    QUALIFY row_number() OVER (PARTITION BY order_id, _ingested_at ORDER BY date_text DESC, _ord) = 1
)
SELECT DISTINCT ON (order_id) * FROM loads WHERE len(offending) = 0 ORDER BY order_id, _ingested_at
