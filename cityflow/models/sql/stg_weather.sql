SELECT ingested_at, location_city,
    temperature_2m AS temperature_celsius,
    windspeed_10m AS windspeed_kmh,
    weathercode,
    forecast_date AS forecast_at,
    _source,
    coalesce(label, 'Unknown') AS weather_description
FROM raw_weather
-- The WMO weather codes that have a label.
LEFT JOIN (VALUES
    (0, 'Clear sky'), (1, 'Mainly clear'), (2, 'Partly cloudy'), (3, 'Overcast'), (45, 'Fog'),
    (61, 'Rain'), (71, 'Snow'), (80, 'Rain showers'), (95, 'Thunderstorm')
) AS labels (weathercode, label) USING (weathercode)
