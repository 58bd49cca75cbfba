SELECT *,
    count(*) OVER last_day AS readings_24h,
    avg(value) OVER last_day AS mean_24h,
    max(value) OVER last_day AS max_24h
FROM (
    SELECT location_id, parameter, measured_at, avg(value) AS value
    FROM raw_air_quality
    WHERE value BETWEEN 0 AND 10000
    GROUP BY ALL
)
WINDOW last_day AS (
    PARTITION BY location_id, parameter ORDER BY epoch_us(measured_at) RANGE 86399999999 PRECEDING
)
