-- The mean is rounded in whole numbers of 1e-12 degrees, so that an exact half is seen as one.
WITH days AS (
    SELECT forecast_date::DATE AS date,
        sum((temperature_2m::VARCHAR::DECIMAL(24, 12) * 1000000000000)::HUGEINT) AS total,
        nullif(count(temperature_2m), 0)::HUGEINT * 10000000000 AS per_hundredth,
        max(windspeed_10m) AS peak
    FROM raw_weather
    GROUP BY ALL
)
SELECT date,
    sign(total) * ((2 * abs(total) + per_hundredth) // (2 * per_hundredth)) / 100
        AS avg_temperature_celsius,
    round(peak::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS max_windspeed_kmh
FROM days
