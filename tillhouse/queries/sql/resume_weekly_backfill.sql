WITH runs AS (
    SELECT *, CASE WHEN status = 'complete' THEN if(window_no <= count(*) OVER () // 2, 1, 2) END AS run
    FROM weekly_backfill
)
SELECT window_no,
       CASE run WHEN 1 THEN 'complete' WHEN 2 THEN 'staging_complete' ELSE 'skipped' END AS status_at_stop,
       run AS finished_in_run, status, fact_orders, fact_sales, sale_amount
FROM runs
