-- The text columns that hold fewer than 255 characters.
SELECT * FROM (VALUES
    ('city', 100), ('state', 100), ('country', 100), ('issuing_bank', 100), ('product_type', 100),
    ('user_type', 50), ('job_level', 50), ('contact_number', 50)
) AS limits(column_name, max_length)
