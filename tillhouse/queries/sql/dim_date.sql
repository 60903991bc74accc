SELECT c.date_key, date, isodow(date)::INTEGER AS day_of_week, month(date)::INTEGER AS month,
       monthname(date) AS month_name, quarter(date)::INTEGER AS quarter, year(date)::INTEGER AS year,
       isodow(date) > 5 AS is_weekend, count(_ord) AS staged_orders
FROM calendar_days c LEFT JOIN parse_order_dates ON iso_day = date
GROUP BY c.date_key, date
