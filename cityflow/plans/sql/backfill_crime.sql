SELECT * EXCLUDE (is_inserted) FROM {{crime_history}} WHERE is_inserted
UNION ALL BY NAME
SELECT * FROM raw_crime
