SELECT * EXCLUDE (batch_id) FROM {{air_quality_inserts}}
UNION ALL BY NAME
SELECT * FROM raw_air_quality
