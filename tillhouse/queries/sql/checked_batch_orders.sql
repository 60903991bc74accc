WITH firsts AS (
    SELECT _ord, trim(order_id, $white_space) AS id, trim(user_id, $white_space) AS buyer,
           estimated_arrival AS estimate
    FROM ops_orders_raw
    WHERE lower(order_id) <> 'nan' AND lower(user_id) <> 'nan'
), delays AS (
    SELECT DISTINCT ON (order_id) order_id, whole AS late
    FROM ops_order_delays_raw JOIN read_numbers ON text = delay_in_days
    ORDER BY order_id, _ord
), built AS (
    SELECT id AS order_id, buyer AS user_id,
           CASE WHEN lower(merchant) <> 'nan' THEN merchant END AS merchant_id,
           CASE WHEN lower(staff) <> 'nan' THEN staff END AS staff_id,
           CASE WHEN lower(campaign) <> 'nan' THEN campaign END AS campaign_id,
           parsed_at AS transaction_date, moment AS estimated_arrival,
           CASE WHEN late BETWEEN DATE '0001-01-01' - moment::DATE AND DATE '9999-12-31' - moment::DATE
                THEN moment + to_days(late) END AS actual_arrival,
           if(d.order_id IS NULL, 0, late) AS delay_in_days, coalesce(late > 0, false) AS is_delayed,
           abs(uptake) >= 1 AS availed, late
    FROM (SELECT DISTINCT ON (id) * FROM firsts WHERE id <> '' AND buyer <> '' ORDER BY id, _ord)
    JOIN parse_order_dates USING (_ord)
    LEFT JOIN read_dates ON text = estimate
    LEFT JOIN delays d ON d.order_id = id
    LEFT JOIN first_order_sides ON side_id = id
    WHERE parsed_at IS NOT NULL
)
SELECT * EXCLUDE (late),
       greatest(length(order_id), length(user_id), length(merchant_id), length(staff_id),
                length(campaign_id)) > 255
       OR delay_in_days IS NULL
       OR (late IS NOT NULL AND estimated_arrival IS NOT NULL AND actual_arrival IS NULL) AS rejected
FROM built
