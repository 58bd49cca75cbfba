WITH case_months AS (
    SELECT persistent_id, month_date, outcome_status
    FROM {{stg_crime}}
    WHERE persistent_id <> '' AND month_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY persistent_id, month_date
        ORDER BY crime_id DESC, outcome_status DESC NULLS LAST
    ) = 1
)
SELECT earlier.outcome_status AS from_outcome,
    later.outcome_status AS to_outcome,
    count(*) AS transitions,
    count(DISTINCT earlier.persistent_id) AS cases,
    avg(date_diff('month', earlier.month_date, later.month_date)) AS avg_months_between
FROM case_months AS earlier
ASOF JOIN case_months AS later
    ON later.persistent_id = earlier.persistent_id AND earlier.month_date < later.month_date
GROUP BY ALL
