WITH cleaned AS (
    SELECT staff_id AS core_id,
           nullif(nullif(trim(COLUMNS(* EXCLUDE (creation_date)), $white_space), 'nan'), 'None')
    FROM core_staff
)
SELECT row_number() OVER (ORDER BY staff_id) AS staff_key, staff_id, name, job_level
FROM (SELECT DISTINCT ON (staff_id) * FROM cleaned WHERE staff_id <> '' ORDER BY staff_id, core_id)
