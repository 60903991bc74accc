SELECT row_number() OVER (ORDER BY campaign_id) AS campaign_key, campaign_id,
       nullif(nullif(campaign_name, 'nan'), 'None') AS campaign_name, discount
FROM core_campaigns
WHERE campaign_id NOT IN ('nan', 'None')
