WITH streets AS (
    SELECT month_date, street_name,
        count(DISTINCT crime_id) AS thefts,
        thefts - count(DISTINCT crime_id) FILTER (is_resolved) AS unresolved
    FROM {{stg_crime}}
    WHERE is_bicycle_theft AND month_date IS NOT NULL AND street_name IS NOT NULL
    GROUP BY month_date, street_name
)
SELECT month_date,
    row_number() OVER (PARTITION BY month_date ORDER BY thefts DESC, street_name) AS position,
    street_name, thefts, unresolved
FROM streets
QUALIFY position <= 10
