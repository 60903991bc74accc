SELECT _ord, p.cents AS price, coalesce(p.size > 0, false) AS price_positive,
       CASE WHEN q.text IS NOT NULL THEN q.whole
            ELSE TRY_CAST(regexp_extract(trim(quantity, $white_space), '^\d+') AS INTEGER)
       END AS quantity_batch,
       CASE WHEN regexp_matches(quantity, '\d') THEN TRY_CAST(regexp_extract(quantity, '\d+') AS INTEGER)
            ELSE 1 END AS quantity_weekly
FROM ops_order_item_prices_raw r
LEFT JOIN read_numbers p ON p.text = translate(r.price, '$,₱', '')
LEFT JOIN read_numbers q ON q.text = quantity
