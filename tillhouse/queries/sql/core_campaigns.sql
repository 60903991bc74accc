SELECT campaign_id, campaign_name,
       CASE WHEN description NOT IN ('nan', 'Nan', 'NaN') THEN description END AS campaign_description,
       discount
FROM campaign_outcomes
WHERE outcome = 'kept'
