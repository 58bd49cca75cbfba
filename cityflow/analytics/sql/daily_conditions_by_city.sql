WITH readings AS (
    SELECT location_city, forecast_date::DATE AS date, forecast_date,
        if(temperature_2m BETWEEN -50 AND 60, temperature_2m, NULL) AS temperature,
        if(windspeed_10m BETWEEN 0 AND 300, windspeed_10m, NULL) AS wind
    FROM raw_weather
    UNION ALL BY NAME
    SELECT location_city, measured_at::DATE AS date, location_id, parameter, value
    FROM raw_air_quality
    WHERE value BETWEEN 0 AND 10000
)
SELECT location_city, date,
    count(DISTINCT forecast_date) AS weather_hours,
    count(DISTINCT location_id) AS air_sites,
    avg(temperature) AS avg_temperature_celsius,
    min(temperature) AS min_temperature_celsius,
    max(temperature) AS max_temperature_celsius,
    max(wind) AS max_windspeed_kmh,
    avg(value) FILTER (parameter = 'pm10') AS avg_pm10,
    avg(value) FILTER (parameter = 'pm25') AS avg_pm25,
    avg(value) FILTER (parameter = 'no2') AS avg_no2,
    avg(value) FILTER (parameter = 'o3') AS avg_o3
FROM readings
GROUP BY ALL
