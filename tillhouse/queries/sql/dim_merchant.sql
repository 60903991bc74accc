WITH cleaned AS (
    SELECT merchant_id AS core_id,
           nullif(nullif(trim(COLUMNS(* EXCLUDE (creation_date)), $white_space), 'nan'), 'None')
    FROM core_merchants
)
SELECT row_number() OVER (ORDER BY merchant_id) AS merchant_key, merchant_id, name, city, state, country
FROM (SELECT DISTINCT ON (merchant_id) * FROM cleaned WHERE merchant_id <> '' ORDER BY merchant_id, core_id)
