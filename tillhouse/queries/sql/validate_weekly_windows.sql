WITH recounted AS (
    SELECT window_no, start_day, end_day, order_count AS planned_count,
           if(start_day IS NULL, (SELECT count(order_id) FROM ops_orders_raw), count(iso_day)) AS recount
    FROM plan_weekly_windows LEFT JOIN parse_order_dates ON iso_day BETWEEN start_day AND end_day
    GROUP BY window_no, start_day, end_day, order_count
)
SELECT window_no, start_day, end_day, planned_count, if(recount > 0, recount, planned_count) AS order_count,
       if(recount > 0, 'staging_complete', 'skipped') AS status
FROM recounted
