SELECT _ord,
       CASE WHEN g.label IN ('Male', 'Female', 'Other', 'Non-Binary', 'Prefer Not To Say')
            THEN g.label END AS gender,
       t.label AS user_type,
       nullif(nullif(trim(name, $white_space), 'nan'), 'None') AS name,
       nullif(nullif(trim(city, $white_space), 'nan'), 'None') AS city,
       nullif(nullif(trim(country, $white_space), 'nan'), 'None') AS country
FROM cust_user_profiles_raw r
LEFT JOIN read_labels g ON g.text = r.gender
LEFT JOIN read_labels t ON t.text = r.user_type
