-- Every category text in staging, with its standard spelling.
WITH texts AS (
    SELECT product_type AS text FROM biz_products_raw
    UNION SELECT gender FROM cust_user_profiles_raw
    UNION SELECT user_type FROM cust_user_profiles_raw
    UNION SELECT job_level FROM ent_merchants_staff_raw
), words AS (
    SELECT text, regexp_extract_all(trim(text, $white_space), '\p{L}+|\P{L}+') AS runs FROM texts
)
SELECT text,
       nullif(array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN runs], ''), 'Nan') AS label
FROM words
