-- By brute force: list every missing hour, then find the runs of days that have any.
WITH incomplete_days AS (
    SELECT table_name, source_key, missing::DATE AS date, count(*) AS readings
    FROM (
        SELECT *, unnest(generate_series(first_missing, last_missing, INTERVAL 1 HOUR)) AS missing
        FROM {{hourly_coverage_gaps}}
    )
    GROUP BY ALL
)
SELECT table_name, source_key,
    min(date) AS start_date,
    max(date) AS end_date,
    sum(readings)::BIGINT AS missing_readings
FROM (
    SELECT *,
        date - row_number() OVER (PARTITION BY table_name, source_key ORDER BY date)::INT AS request
    FROM incomplete_days
)
GROUP BY table_name, source_key, request
