SELECT merchant_id, name, street, city, state, country, contact_number, creation_date
FROM first_merchants_and_staff ANTI JOIN merchant_and_staff_violations USING (_ord)
WHERE feed = 'merchant'
