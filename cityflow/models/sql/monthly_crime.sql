SELECT *,
    round((resolved_count / incident_count * 100)::VARCHAR::DECIMAL(38, 18), 1)::DOUBLE
        AS resolution_rate_pct
FROM (
    SELECT month_date, category,
        count(*) AS incident_count,
        count(outcome_status) AS resolved_count,
        count(*) FILTER (is_bicycle_theft) AS bicycle_theft_count
    FROM {{stg_crime}}
    GROUP BY ALL
)
