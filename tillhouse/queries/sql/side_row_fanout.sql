SELECT order_id, o.n AS order_rows, coalesce(d.n, 0) AS delay_rows, coalesce(m.n, 0) AS merchant_rows,
       coalesce(c.n, 0) AS campaign_rows,
       (o.n::HUGEINT * coalesce(d.n, 1) * coalesce(m.n, 1) * coalesce(c.n, 1))::DECIMAL(38, 0) AS joined_rows
FROM (SELECT order_id, count(*) AS n FROM ops_orders_raw GROUP BY 1) o
LEFT JOIN (SELECT order_id, count(*) AS n FROM ops_order_delays_raw GROUP BY 1) d USING (order_id)
LEFT JOIN (SELECT order_id, count(*) AS n FROM ent_order_merchants_raw GROUP BY 1) m USING (order_id)
LEFT JOIN (SELECT order_id, count(*) AS n FROM mkt_campaign_transactions_raw GROUP BY 1) c USING (order_id)
WHERE order_id <> '' AND joined_rows > order_rows
