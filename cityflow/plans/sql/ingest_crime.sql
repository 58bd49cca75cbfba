SELECT * EXCLUDE (batch_id) FROM {{crime_inserts}}
UNION ALL BY NAME
SELECT * FROM raw_crime
