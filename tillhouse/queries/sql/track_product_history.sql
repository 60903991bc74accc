WITH firsts AS (
    SELECT * FROM biz_products_raw QUALIFY _ord = min(_ord) OVER (PARTITION BY _ingested_at, product_id)
), cleaned AS (
    SELECT trim(r.product_id, $white_space) AS product_id, trim(r.product_name, $white_space) AS product_name,
           label AS product_type, cents AS price, _ingested_at AS valid_from
    FROM firsts r
    LEFT JOIN read_numbers n ON n.text = translate(r.price, '$,₱', '')
    LEFT JOIN read_labels l ON l.text = r.product_type
    WHERE lower(r.product_id) <> 'nan' AND lower(r.product_name) <> 'nan' AND size > 0
      AND trim(r.product_id, $white_space) <> '' AND trim(r.product_name, $white_space) <> ''
    QUALIFY _ord = min(_ord) OVER (PARTITION BY _ingested_at, trim(r.product_id, $white_space))
), versions AS (
    SELECT * FROM cleaned
    WHERE price IS NOT NULL AND length(product_id) <= 255 AND length(product_name) <= 255
      AND coalesce(length(product_type), 0) <= 100
    WINDOW in_time AS (PARTITION BY product_id ORDER BY valid_from)
    QUALIFY product_name IS DISTINCT FROM lag(product_name) OVER in_time
         OR product_type IS DISTINCT FROM lag(product_type) OVER in_time
         OR price IS DISTINCT FROM lag(price) OVER in_time
)
SELECT product_id, (row_number() OVER in_time)::INTEGER AS version_no, product_name, product_type, price, valid_from,
       lead(valid_from) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM versions
WINDOW in_time AS (PARTITION BY product_id ORDER BY valid_from)
