-- Each table gets an uncounted row of nulls, so that an empty one still shows its columns.
WITH cells AS (
    SELECT 'biz_products_raw' AS table_name, column_name, cell, _ord
    FROM (FROM biz_products_raw UNION ALL BY NAME SELECT NULL AS _ord)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^[^_]')))
    UNION ALL
    SELECT 'cust_user_profiles_raw' AS table_name, column_name, cell, _ord
    FROM (FROM cust_user_profiles_raw UNION ALL BY NAME SELECT NULL AS _ord)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^[^_]')))
    UNION ALL
    SELECT 'cust_jobs_cards_raw' AS table_name, column_name, cell, _ord
    FROM (FROM cust_jobs_cards_raw UNION ALL BY NAME SELECT NULL AS _ord)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^[^_]')))
    UNION ALL
    SELECT 'ent_merchants_staff_raw' AS table_name, column_name, cell, _ord
    FROM (FROM ent_merchants_staff_raw UNION ALL BY NAME SELECT NULL AS _ord)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^[^_]')))
    UNION ALL
    SELECT 'ent_order_merchants_raw' AS table_name, column_name, cell, _ord
    FROM (FROM ent_order_merchants_raw UNION ALL BY NAME SELECT NULL AS _ord)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^[^_]')))
    UNION ALL
    SELECT 'mkt_campaigns_raw' AS table_name, column_name, cell, _ord
    FROM (FROM mkt_campaigns_raw UNION ALL BY NAME SELECT NULL AS _ord)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^[^_]')))
    UNION ALL
    SELECT 'mkt_campaign_transactions_raw' AS table_name, column_name, cell, _ord
    FROM (FROM mkt_campaign_transactions_raw UNION ALL BY NAME SELECT NULL AS _ord)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^[^_]')))
    UNION ALL
    SELECT 'ops_orders_raw' AS table_name, column_name, cell, _ord
    FROM (FROM ops_orders_raw UNION ALL BY NAME SELECT NULL AS _ord)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^[^_]')))
    UNION ALL
    SELECT 'ops_order_delays_raw' AS table_name, column_name, cell, _ord
    FROM (FROM ops_order_delays_raw UNION ALL BY NAME SELECT NULL AS _ord)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^[^_]')))
    UNION ALL
    SELECT 'ops_order_item_prices_raw' AS table_name, column_name, cell, _ord
    FROM (FROM ops_order_item_prices_raw UNION ALL BY NAME SELECT NULL AS _ord)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^[^_]')))
    UNION ALL
    SELECT 'ops_order_item_products_raw' AS table_name, column_name, cell, _ord
    FROM (FROM ops_order_item_products_raw UNION ALL BY NAME SELECT NULL AS _ord)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^[^_]')))
), trimmed AS (
    SELECT *, trim(cell, $white_space) AS bare, lower(bare) IN ('nan', 'none', 'nat') AS is_token FROM cells
)
SELECT table_name, column_name, count(_ord) AS row_count, count(_ord) - count(cell) AS null_count,
       count(*) FILTER (bare = '') AS blank_count, count(*) FILTER (is_token) AS token_count,
       count(*) FILTER (bare <> cell AND bare <> '' AND NOT is_token) AS padded_count,
       max(length(cell))::INTEGER AS max_length
FROM trimmed
WHERE column_name <> 'feed'
GROUP BY table_name, column_name
