WITH days AS (
    SELECT parsed_at::DATE AS day, min(parsed_at::DATE) OVER () AS first_day,
           max(parsed_at::DATE) OVER () AS last_day
    FROM parse_order_dates
    WHERE parsed_at IS NOT NULL
), weeks AS (
    SELECT last_day - (7 * ((last_day - day) // 7))::INTEGER AS end_day, first_day, count(*) AS order_count
    FROM days
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY end_day DESC))::INTEGER AS window_no,
       greatest(end_day - 6, first_day) AS start_day, end_day, order_count
FROM weeks
UNION ALL
SELECT 1, NULL, NULL, 0 WHERE NOT EXISTS (FROM days)
