SELECT count(*) AS responses, count(DISTINCT campaign_key) AS campaigns,
       sum(order_total_amount) AS gross_revenue, sum(order_discount_amount) AS discounts,
       sum(order_net_amount) AS net_revenue
FROM fact_campaign_response
