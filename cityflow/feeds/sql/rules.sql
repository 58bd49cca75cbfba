-- The quality rules in the order in which they are reported. Null rules have no bounds.
SELECT * FROM (VALUES
    ('weather', 1, 'null', 'forecast_date', NULL::DOUBLE, NULL::DOUBLE),
    ('weather', 2, 'null', 'location_city', NULL, NULL),
    ('weather', 3, 'null', 'temperature_2m', NULL, NULL),
    ('weather', 4, 'range', 'temperature_2m', -50, 60),
    ('weather', 5, 'range', 'windspeed_10m', 0, 300),
    ('weather', 6, 'range', 'weathercode', 0, 99),
    ('air_quality', 1, 'null', 'parameter', NULL, NULL),
    ('air_quality', 2, 'null', 'value', NULL, NULL),
    ('air_quality', 3, 'null', 'measured_at', NULL, NULL),
    ('air_quality', 4, 'range', 'value', 0, 10000),
    ('news', 1, 'null', 'article_id', NULL, NULL),
    ('news', 2, 'null', 'title', NULL, NULL),
    ('news', 3, 'null', 'url', NULL, NULL),
    ('countries', 1, 'null', 'country_code', NULL, NULL),
    ('countries', 2, 'null', 'country_name', NULL, NULL),
    ('bikepoints', 1, 'null', 'station_id', NULL, NULL),
    ('bikepoints', 2, 'null', 'snapshot_date', NULL, NULL),
    ('bikepoints', 3, 'null', 'nb_docks', NULL, NULL),
    ('bikepoints', 4, 'range', 'lat', 51, 52),
    ('bikepoints', 5, 'range', 'lon', -1, 0.5),
    ('bikepoints', 6, 'range', 'nb_bikes', 0, 100),
    ('bikepoints', 7, 'range', 'nb_docks', 1, 100),
    ('bank_holidays', 1, 'null', 'division', NULL, NULL),
    ('bank_holidays', 2, 'null', 'title', NULL, NULL),
    ('bank_holidays', 3, 'null', 'holiday_date', NULL, NULL),
    ('crime', 1, 'null', 'crime_id', NULL, NULL),
    ('crime', 2, 'null', 'category', NULL, NULL),
    ('crime', 3, 'null', 'month', NULL, NULL)
) AS rules (feed, turn, reason, column_name, low, high)
