SELECT * EXCLUDE (is_inserted) FROM {{air_quality_history}} WHERE is_inserted
UNION ALL BY NAME
SELECT * FROM raw_air_quality
