SELECT _ord, moment AS parsed_at, strftime(moment, '%Y%m%d')::INTEGER AS date_key, iso_day
FROM ops_orders_raw LEFT JOIN read_dates ON text = transaction_date
