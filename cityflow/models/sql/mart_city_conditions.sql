SELECT * REPLACE (coalesce(parameters_measured, '') AS parameters_measured)
FROM {{daily_weather}}
LEFT JOIN {{daily_air_quality}} USING (date)
