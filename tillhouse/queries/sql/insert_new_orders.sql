WITH loads AS (
    SELECT *, if(_ingested_at < TIMESTAMP '2024-07-01', 1, 2) AS load_no
    FROM weekly_order_copies
    QUALIFY row_number() OVER (PARTITION BY order_id, load_no ORDER BY date_text DESC, _ord) = 1
)
SELECT kept.*, load_no
FROM loads
WHERE len(offending) = 0
QUALIFY load_no = min(load_no) OVER (PARTITION BY loads.order_id)
