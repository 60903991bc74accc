WITH early AS (
    SELECT * FROM mkt_campaigns_raw WHERE _ingested_at < TIMESTAMP '2024-07-01'
    QUALIFY _ord = min(_ord) OVER (PARTITION BY campaign_id)
), named AS (
    SELECT DISTINCT ON (c.campaign_id) c.*
    FROM early JOIN campaign_outcomes c USING (_ord)
    WHERE c.campaign_id <> '' AND c.campaign_name <> ''
      AND lower(early.campaign_id) <> 'nan' AND lower(early.campaign_name) <> 'nan'
    ORDER BY c.campaign_id, _ord
)
SELECT order_id, campaign_id, campaign_key, order_total_amount, order_total_amount AS net_before,
       order_discount_amount AS discount_after, order_net_amount AS net_after
FROM fact_campaign_response JOIN dim_campaign USING (campaign_key)
WHERE campaign_id NOT IN (SELECT campaign_id FROM named WHERE length(campaign_name) <= 255)
