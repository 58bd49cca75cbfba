WITH high_hours AS (
    SELECT location_id, date_trunc('hour', measured_at) AS clock_hour, max(value) AS level
    FROM raw_air_quality
    WHERE parameter = 'pm25' AND value BETWEEN 0 AND 10000
    GROUP BY ALL
    HAVING level > 25
),
spells AS (
    SELECT *,
        clock_hour - to_hours(row_number() OVER (PARTITION BY location_id ORDER BY clock_hour))
            AS spell
    FROM high_hours
)
SELECT location_id,
    min(clock_hour) AS first_hour,
    max(clock_hour) AS last_hour,
    count(*) AS hours,
    max(level) AS peak_value,
    avg(level) AS mean_value
FROM spells
GROUP BY location_id, spell
HAVING count(*) >= 3
