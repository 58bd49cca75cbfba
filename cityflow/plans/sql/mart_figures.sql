-- One row for each measure of each row of the conditions and safety marts.
SELECT 'mart_city_conditions' AS mart, date AS period, NULL::VARCHAR AS crime_category,
    unnest(['avg_temperature_celsius', 'max_windspeed_kmh', 'parameters_measured']) AS measure,
    unnest([
        avg_temperature_celsius,
        max_windspeed_kmh,
        len(regexp_extract_all(parameters_measured, '[^,]+'))
    ]::DOUBLE[]) AS figure
FROM {{mart_city_conditions}}
UNION ALL
SELECT 'mart_safety_overview', month_date, crime_category,
    unnest(['incident_count', 'resolved_count', 'bicycle_theft_count', 'resolution_rate_pct']),
    unnest([incident_count, resolved_count, bicycle_theft_count, resolution_rate_pct]::DOUBLE[])
FROM {{mart_safety_overview}}
