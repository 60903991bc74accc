SELECT * EXCLUDE (rejected) FROM checked_batch_orders WHERE NOT rejected
