SELECT * EXCLUDE (batch_id) FROM {{bikepoints_inserts}}
UNION ALL BY NAME
SELECT * FROM raw_bikepoints
