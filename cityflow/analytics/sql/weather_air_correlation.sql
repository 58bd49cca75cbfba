WITH conditions AS (
    SELECT location_city, forecast_date AS measured_at,
        avg(temperature_2m) AS temperature, avg(windspeed_10m) AS wind
    FROM raw_weather
    WHERE temperature_2m BETWEEN -50 AND 60 AND windspeed_10m BETWEEN 0 AND 300
    GROUP BY ALL
),
levels AS (
    SELECT location_city, parameter, measured_at, avg(value) AS level
    FROM raw_air_quality
    WHERE value BETWEEN 0 AND 10000
    GROUP BY ALL
)
SELECT location_city, parameter,
    count(*) AS hours,
    if(hours >= 3, nullif(corr(level, wind), 'NaN'), NULL) AS wind_correlation,
    if(hours >= 3, nullif(corr(level, temperature), 'NaN'), NULL) AS temperature_correlation
FROM levels
JOIN conditions USING (location_city, measured_at)
GROUP BY location_city, parameter
