SELECT count(*) AS campaigns, min(discount) AS min_discount, max(discount) AS max_discount,
       avg(discount)::DOUBLE AS mean_discount
FROM core_campaigns
