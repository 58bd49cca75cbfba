WITH filled_weather AS MATERIALIZED {{backfill_weather}},
filled_air AS MATERIALIZED {{backfill_air_quality}},
filled_crime AS MATERIALIZED {{backfill_crime}},
restated AS (
    WITH raw_weather AS (FROM filled_weather),
    raw_air_quality AS (FROM filled_air),
    raw_crime AS (FROM filled_crime)
    FROM {{mart_figures}}
)
SELECT restated.* EXCLUDE (figure),
    if(published.mart IS NULL, 'added', 'revised') AS change,
    published.figure AS old_value,
    restated.figure AS new_value
FROM restated
LEFT JOIN {{mart_figures}} AS published
    ON published.mart = restated.mart
    AND published.measure = restated.measure
    AND published.period IS NOT DISTINCT FROM restated.period
    AND published.crime_category IS NOT DISTINCT FROM restated.crime_category
WHERE published.mart IS NULL OR published.figure IS DISTINCT FROM restated.figure
