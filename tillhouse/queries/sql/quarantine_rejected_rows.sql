WITH texts AS (
    SELECT 'core_products' AS table_name, _ord, product_id, product_name, product_type
    FROM product_outcomes WHERE outcome = 'rejected'
    UNION ALL BY NAME
    SELECT 'core_campaigns' AS table_name, _ord, campaign_id, campaign_name
    FROM campaign_outcomes WHERE outcome = 'rejected'
    UNION ALL BY NAME
    SELECT 'core_users' AS table_name, * EXCLUDE (birthdate, creation_date, outcome)
    FROM user_outcomes WHERE outcome = 'rejected'
), listed AS (
    SELECT 'core_orders' AS table_name, _ord, unnest(offending) AS column_name FROM latest_order_copies
    UNION ALL SELECT 'core_line_items', _ord, unnest(offending) FROM checked_weekly_lines
    UNION ALL SELECT 'core_products', _ord, 'price' FROM product_outcomes
              WHERE outcome = 'rejected' AND price IS NULL
)
SELECT table_name, _ord, column_name, 'too_long' AS reason
FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE (table_name, _ord)) INTO NAME column_name VALUE cell)
LEFT JOIN short_columns USING (column_name)
WHERE length(cell) > coalesce(max_length, 255)
UNION ALL SELECT *, if(ends_with(column_name, '_id'), 'too_long', 'overflow') FROM listed
UNION ALL SELECT * FROM merchant_and_staff_violations
