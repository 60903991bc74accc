-- Every staged profile, assembled, with the first outcome that applies to it.
WITH jobs AS (
    SELECT DISTINCT ON (user_id) * FROM cust_jobs_cards_raw WHERE feed = 'job' ORDER BY user_id, _ord
), cards AS (
    SELECT DISTINCT ON (user_id) * FROM tokenize_cards ORDER BY user_id, _ord
), assembled AS (
    SELECT p._ord, p.user_id, p.name, n.gender,
           CASE WHEN b.moment BETWEEN TIMESTAMP '1900-01-01' AND TIMESTAMP '2025-07-01'
                THEN b.moment::DATE END AS birthdate,
           p.street, p.city, p.state, p.country, p.device_address,
           CASE WHEN s.moment <= TIMESTAMP '2025-07-01' THEN s.moment END AS creation_date,
           n.user_type, j.job_title, if(j.job_title = 'Student', 'N/A', j.job_level) AS job_level,
           c.issuing_bank, c.credit_card_token
    FROM cust_user_profiles_raw p
    JOIN normalize_profile_text n ON n._ord = p._ord
    LEFT JOIN read_dates b ON b.text = p.birthdate
    LEFT JOIN read_dates s ON s.text = p.creation_date
    LEFT JOIN jobs j ON j.user_id = p.user_id
    LEFT JOIN cards c ON c.user_id = p.user_id
)
SELECT *,
       CASE WHEN _ord > min(_ord) OVER (PARTITION BY user_id) THEN 'duplicate'
            WHEN user_id IS NULL OR name IS NULL THEN 'missing_field'
            WHEN greatest(length(user_type), length(job_level)) > 50
                 OR greatest(length(city), length(state), length(country), length(issuing_bank)) > 100
                 OR greatest(length(user_id), length(name), length(street), length(device_address),
                             length(job_title)) > 255 THEN 'rejected'
            ELSE 'kept' END AS outcome
FROM assembled
