SELECT _ord, user_id, issuing_bank,
       CASE WHEN lower(credit_card_number) <> 'nan' THEN sha256(credit_card_number) END AS credit_card_token
FROM cust_jobs_cards_raw
WHERE feed = 'card'
