WITH priced AS (
    SELECT *, order_total * if(availed, coalesce(discount, 0), 0) * 0.01 AS reduction
    FROM core_orders_weekly JOIN order_totals USING (order_id) LEFT JOIN core_campaigns USING (campaign_id)
    WHERE campaign_id IS NOT NULL AND order_total < 100000000
      AND (transaction_date IS NULL OR year(transaction_date) BETWEEN 2019 AND 2035)
)
SELECT row_number() OVER (ORDER BY order_id) AS response_key, order_id,
       strftime(transaction_date, '%Y%m%d')::INTEGER AS transaction_date_key,
       user_key, merchant_key, campaign_key, order_total::DECIMAL(10, 2) AS order_total_amount,
       round(reduction, 2)::DECIMAL(10, 2) AS order_discount_amount,
       round(order_total - reduction, 2)::DECIMAL(10, 2) AS order_net_amount
FROM priced
LEFT JOIN dim_user USING (user_id)
LEFT JOIN dim_merchant USING (merchant_id)
LEFT JOIN dim_campaign USING (campaign_id)
