SELECT * EXCLUDE (is_inserted) FROM {{weather_history}} WHERE is_inserted
UNION ALL BY NAME
SELECT * FROM raw_weather
