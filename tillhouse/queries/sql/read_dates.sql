-- Every date text in staging, with the moment it names and the ISO day it starts with.
WITH texts AS (
    SELECT transaction_date AS text FROM ops_orders_raw
    UNION SELECT estimated_arrival FROM ops_orders_raw
    UNION SELECT birthdate FROM cust_user_profiles_raw
    UNION SELECT creation_date FROM cust_user_profiles_raw
    UNION SELECT creation_date FROM ent_merchants_staff_raw
), parts AS (
    SELECT text, unnest(regexp_extract(
        trim(text, $white_space),
        '^(.*?)(?:[ T](\d\d?):(\d\d)(?::(\d\d)(?:\.(\d{1,6}))?)?)?$', ['d', 'h', 'm', 's', 'f']))
    FROM texts
), days AS (
    SELECT text,
           CASE WHEN regexp_full_match(d, '\d{4}-\d\d-\d\d') THEN try_strptime(d, '%Y-%m-%d')
                WHEN regexp_full_match(d, '\d{4}/\d\d?/\d\d?') THEN try_strptime(d, '%Y/%m/%d')
                WHEN regexp_full_match(d, '\d\d?/\d\d?/\d{4}')
                    THEN coalesce(try_strptime(d, '%m/%d/%Y'), try_strptime(d, '%d/%m/%Y'))
                WHEN regexp_full_match(d, '\d{8}') THEN try_strptime(d, '%Y%m%d')
                WHEN regexp_full_match(d, '[A-Za-z]{3} \d\d?, \d{4}') THEN try_strptime(d, '%b %d, %Y')
                WHEN regexp_full_match(d, '\d\d? [A-Za-z]{3} \d{4}') THEN try_strptime(d, '%d %b %Y')
           END AS midnight,
           ('0' || h)::BIGINT AS h, ('0' || m)::BIGINT AS m, ('0' || s)::BIGINT AS s,
           rpad(f, 6, '0')::BIGINT AS micros,
           CASE WHEN regexp_matches(text, '^\d{4}-\d\d-\d\d')
                THEN try_strptime(left(text, 10), '%Y-%m-%d') END AS iso
    FROM parts
)
SELECT text,
       CASE WHEN year(midnight) >= 1 AND h < 24 AND m < 60 AND s < 60
            THEN midnight + to_microseconds(((h * 60 + m) * 60 + s) * 1000000 + micros) END AS moment,
       CASE WHEN year(iso) >= 1 THEN iso::DATE END AS iso_day
FROM days
