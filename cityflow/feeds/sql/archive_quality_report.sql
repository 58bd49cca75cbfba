SELECT * EXCLUDE (archived, violations) FROM {{checked_batches}} WHERE archived
