SELECT strftime(day, '%Y%m%d')::INTEGER AS date_key, day::DATE AS date
FROM generate_series(DATE '2019-01-01', DATE '2035-12-31', INTERVAL 1 DAY) AS days(day)
