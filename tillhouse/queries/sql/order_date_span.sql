SELECT min(parsed_at::DATE) AS first_day, max(parsed_at::DATE) AS last_day, count(parsed_at) AS dated_rows,
       count(*) - count(parsed_at) AS undated_rows
FROM parse_order_dates
