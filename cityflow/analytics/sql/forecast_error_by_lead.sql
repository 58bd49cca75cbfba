WITH observations AS (
    SELECT location_city, forecast_date, avg(temperature_2m) AS observed
    FROM (SELECT unnest(records, max_depth := 2) FROM {{weather_batches}} WHERE archived)
    WHERE temperature_2m BETWEEN -50 AND 60
    GROUP BY ALL
)
SELECT location_city,
    forecast_date::DATE - ingested_at::DATE AS lead_days,
    count(*) AS forecasts,
    avg(temperature_2m - observed) AS bias,
    avg(abs(temperature_2m - observed)) AS mae,
    sqrt(avg((temperature_2m - observed) ^ 2)) AS rmse
FROM raw_weather
JOIN observations USING (location_city, forecast_date)
WHERE _source = 'open-meteo' AND temperature_2m BETWEEN -50 AND 60
GROUP BY ALL
