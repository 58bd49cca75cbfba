WITH clock_hours AS (
    SELECT * FROM {{stg_weather}}
    QUALIFY row_number() OVER (
        PARTITION BY location_city, forecast_at ORDER BY weathercode DESC NULLS LAST
    ) = 1
),
kinds AS (
    SELECT location_city, date_trunc('month', forecast_at)::DATE AS month_date, weather_description,
        count(*) AS hours
    FROM clock_hours
    GROUP BY ALL
)
SELECT *, 100 * hours / sum(hours) OVER (PARTITION BY location_city, month_date) AS share_pct
FROM kinds
