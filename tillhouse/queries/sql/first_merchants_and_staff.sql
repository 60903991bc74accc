SELECT _ord, feed, merchant_id, staff_id, name, label AS job_level, street, city, state, country,
       contact_number, moment AS creation_date
FROM ent_merchants_staff_raw r
LEFT JOIN read_dates d ON d.text = r.creation_date
LEFT JOIN read_labels l ON l.text = r.job_level
QUALIFY _ord = min(_ord) OVER (PARTITION BY feed, if(feed = 'staff', staff_id, merchant_id))
