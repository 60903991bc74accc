WITH cells AS (
    SELECT feed, _ord, unnest(map_entries(MAP {
        feed || '_id': if(feed = 'staff', staff_id, merchant_id), 'name': name, 'street': street,
        'job_level': if(feed = 'staff', job_level, NULL), 'city': city, 'state': state, 'country': country,
        'contact_number': contact_number}), recursive := true)
    FROM first_merchants_and_staff
    WHERE feed IN ('merchant', 'staff')
)
SELECT if(feed = 'staff', 'core_staff', 'core_merchants') AS table_name, _ord, key AS column_name,
       if(value IS NULL, 'null_key', 'too_long') AS reason
FROM cells LEFT JOIN short_columns ON column_name = key
WHERE length(value) > coalesce(max_length, 255) OR (key = feed || '_id' AND value IS NULL)
