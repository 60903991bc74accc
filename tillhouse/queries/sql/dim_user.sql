WITH cleaned AS (
    SELECT user_id AS core_id, birthdate,
           nullif(nullif(trim(COLUMNS(
               '^(user_id|name|gender|street|city|state|country|user_type|job_title|job_level)$'
           ), $white_space), 'nan'), 'None')
    FROM core_users
)
SELECT row_number() OVER (ORDER BY user_id) AS user_key, user_id, name, gender, birthdate, street, city, state,
       country, user_type, job_title, job_level
FROM (SELECT DISTINCT ON (user_id) * FROM cleaned WHERE user_id <> '' ORDER BY user_id, core_id)
