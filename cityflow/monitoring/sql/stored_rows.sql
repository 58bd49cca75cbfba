-- The rows of all raw tables, and their merge keys, as JSON.
SELECT 'weather' AS feed, to_json(r) AS document,
    json_array(forecast_date, location_city) AS merge_key
FROM raw_weather AS r
UNION ALL
SELECT 'air_quality', to_json(r), json_array(location_id, parameter, measured_at)
FROM raw_air_quality AS r
UNION ALL
SELECT 'news', to_json(r), json_array(article_id) FROM raw_news AS r
UNION ALL
SELECT 'countries', to_json(r), json_array(country_code) FROM raw_countries AS r
UNION ALL
SELECT 'bikepoints', to_json(r), json_array(station_id, snapshot_date) FROM raw_bikepoints AS r
UNION ALL
SELECT 'bank_holidays', to_json(r), json_array(division, holiday_date, title)
FROM raw_bank_holidays AS r
UNION ALL
SELECT 'crime', to_json(r), json_array(crime_id) FROM raw_crime AS r
