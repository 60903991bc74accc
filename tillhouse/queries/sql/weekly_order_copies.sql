-- Every staged order that the weekly rules consider, as it would be stored if it were the only copy.
WITH delays AS (
    SELECT DISTINCT ON (order_id) order_id, if(text IS NULL, 0, whole) AS late
    FROM ops_order_delays_raw LEFT JOIN read_numbers ON text = delay_in_days
    ORDER BY order_id, _ord
), copies AS (
    SELECT o._ord, o._ingested_at, o.order_id AS staged_id, o.transaction_date AS date_text,
           trim(o.order_id, $white_space) AS order_id, trim(o.user_id, $white_space) AS user_id,
           CASE WHEN lower(merchant) NOT IN ('', 'nan', 'none') THEN merchant END AS merchant_id,
           CASE WHEN lower(staff) NOT IN ('', 'nan', 'none') THEN staff END AS staff_id,
           CASE WHEN lower(campaign) NOT IN ('', 'nan', 'none') THEN campaign END AS campaign_id,
           parsed_at AS transaction_date, e.estimated_arrival,
           CASE WHEN late BETWEEN 1 AND DATE '9999-12-31' - e.estimated_arrival::DATE
                THEN e.estimated_arrival + to_days(late) END AS actual_arrival,
           if(d.order_id IS NULL, 0, late) AS delay_in_days, coalesce(late > 0, false) AS is_delayed,
           coalesce(uptake <> 0, false) AS availed
    FROM ops_orders_raw o
    JOIN parse_order_dates p ON p._ord = o._ord
    JOIN resolve_estimated_arrivals e ON e._ord = o._ord
    LEFT JOIN delays d ON d.order_id = o.order_id
    LEFT JOIN first_order_sides ON side_id = o.order_id
    WHERE o.order_id <> '' AND o.user_id <> '' AND iso_day IS NOT NULL
)
SELECT _ord, _ingested_at, staged_id, date_text, order_id,
       struct_pack(order_id, user_id, merchant_id, staff_id, campaign_id, transaction_date, estimated_arrival,
                   actual_arrival, delay_in_days, is_delayed, availed) AS kept,
       list_distinct([
           if(length(order_id) > 255, 'order_id', NULL), if(length(user_id) > 255, 'user_id', NULL),
           if(length(merchant_id) > 255, 'merchant_id', NULL), if(length(staff_id) > 255, 'staff_id', NULL),
           if(length(campaign_id) > 255, 'campaign_id', NULL),
           if(delay_in_days IS NULL, 'delay_in_days', NULL),
           if(is_delayed AND estimated_arrival IS NOT NULL AND actual_arrival IS NULL, 'actual_arrival', NULL)
       ]) AS offending
FROM copies
