-- The intact responses of all feeds, with their records and merge keys as lists of JSON.
SELECT archived, batch_id, feed, [to_json(r) FOR r IN records] AS documents,
    [json_array(r.forecast_date, r.location_city) FOR r IN records] AS merge_keys
FROM {{weather_batches}}
UNION ALL
SELECT archived, batch_id, feed, [to_json(r) FOR r IN records],
    [json_array(r.location_id, r.parameter, r.measured_at) FOR r IN records]
FROM {{air_quality_batches}}
UNION ALL
SELECT archived, batch_id, feed, [to_json(r) FOR r IN records],
    [json_array(r.article_id) FOR r IN records]
FROM {{news_batches}}
UNION ALL
SELECT archived, batch_id, feed, [to_json(r) FOR r IN records],
    [json_array(r.country_code) FOR r IN records]
FROM {{countries_batches}}
UNION ALL
SELECT archived, batch_id, feed, [to_json(r) FOR r IN records],
    [json_array(r.station_id, r.snapshot_date) FOR r IN records]
FROM {{bikepoints_batches}}
UNION ALL
SELECT archived, batch_id, feed, [to_json(r) FOR r IN records],
    [json_array(r.division, r.holiday_date, r.title) FOR r IN records]
FROM {{bank_holidays_batches}}
UNION ALL
SELECT archived, batch_id, feed, [to_json(r) FOR r IN records],
    [json_array(r.crime_id) FOR r IN records]
FROM {{crime_batches}}
