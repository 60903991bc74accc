-- Every staged campaign, cleaned, with the first outcome that applies to it.
WITH screened AS (
    SELECT _ord, trim(r.campaign_id, $white_space) AS campaign_id,
           trim(r.campaign_name, $white_space) AS campaign_name,
           trim(campaign_description, $white_space) AS description,
           (CASE WHEN size > 100 THEN 100 WHEN size > 0 THEN cents ELSE 0 END)::DECIMAL(5, 2) AS discount,
           CASE WHEN _ord > min(_ord) OVER (PARTITION BY r.campaign_id) THEN 'duplicate'
                WHEN coalesce(lower(r.campaign_id) = 'nan' OR lower(r.campaign_name) = 'nan'
                              OR trim(r.campaign_id, $white_space) = ''
                              OR trim(r.campaign_name, $white_space) = '', true) THEN 'missing_field'
           END AS dropped
    FROM mkt_campaigns_raw r LEFT JOIN read_numbers ON text = replace(r.discount, '%', '')
)
SELECT *,
       CASE WHEN dropped IS NOT NULL THEN dropped
            WHEN _ord > min(_ord) OVER (PARTITION BY campaign_id, dropped) THEN 'duplicate_after_trim'
            WHEN length(campaign_id) > 255 OR length(campaign_name) > 255 THEN 'rejected'
            ELSE 'kept' END AS outcome
FROM screened
