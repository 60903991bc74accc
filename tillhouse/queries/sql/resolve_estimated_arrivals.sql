WITH estimates AS (
    SELECT _ord, parsed_at, moment, trim(estimated_arrival, $white_space) AS bare,
           TRY_CAST(regexp_extract(bare, '^(\d+)[\t-\r\x{85}\p{Z}]*[dD][aA][yY][sS]?$', 1) AS INTEGER) AS span,
           CASE WHEN parsed_at IS NULL THEN 'none'
                WHEN moment IS NOT NULL AND regexp_full_match(bare, '\d{4}-\d\d-\d\d') THEN 'iso'
                WHEN year(moment) BETWEEN 2000 AND 2030 THEN 'date'
                WHEN span <= DATE '9999-12-31' - parsed_at::DATE THEN 'duration'
                ELSE 'none' END AS basis
    FROM ops_orders_raw
    JOIN parse_order_dates USING (_ord)
    LEFT JOIN read_dates ON text = estimated_arrival
)
SELECT _ord,
       CASE WHEN basis = 'duration' THEN parsed_at + to_days(span)
            WHEN basis <> 'none' THEN moment END AS estimated_arrival,
       basis
FROM estimates
