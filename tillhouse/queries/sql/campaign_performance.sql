SELECT c.campaign_id, campaign_name, discount, count(*) AS responses,
       count(*) FILTER (availed) AS availed_orders, sum(order_total_amount) AS gross_revenue,
       sum(order_discount_amount) AS discounts, sum(order_net_amount) AS net_revenue
FROM fact_campaign_response
JOIN core_orders_weekly USING (order_id)
LEFT JOIN dim_campaign c USING (campaign_key)
GROUP BY c.campaign_id, campaign_name, discount
