-- Every staged product, cleaned, with the first outcome that applies to it.
WITH screened AS (
    SELECT _ord, trim(r.product_id, $white_space) AS product_id,
           trim(r.product_name, $white_space) AS product_name, label AS product_type, cents AS price,
           CASE WHEN _ord > min(_ord) OVER (PARTITION BY r.product_id) THEN 'duplicate'
                WHEN coalesce(lower(r.product_id) = 'nan' OR lower(r.product_name) = 'nan'
                              OR trim(r.product_id, $white_space) = ''
                              OR trim(r.product_name, $white_space) = '', true) THEN 'missing_field'
                WHEN coalesce(size, 0) <= 0 THEN 'bad_price' END AS dropped
    FROM biz_products_raw r
    LEFT JOIN read_numbers n ON n.text = translate(r.price, '$,₱', '')
    LEFT JOIN read_labels l ON l.text = r.product_type
)
SELECT *,
       CASE WHEN dropped IS NOT NULL THEN dropped
            WHEN _ord > min(_ord) OVER (PARTITION BY product_id, dropped) THEN 'duplicate_after_trim'
            WHEN price IS NULL OR length(product_id) > 255 OR length(product_name) > 255
                 OR length(product_type) > 100 THEN 'rejected'
            ELSE 'kept' END AS outcome
FROM screened
