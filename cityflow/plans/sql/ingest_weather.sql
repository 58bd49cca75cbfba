SELECT * EXCLUDE (batch_id) FROM {{weather_inserts}}
UNION ALL BY NAME
SELECT * FROM raw_weather
