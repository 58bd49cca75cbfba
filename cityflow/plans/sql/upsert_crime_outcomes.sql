WITH latest AS (
    SELECT crime_id, batch_id, month, outcome_status
    FROM {{accepted_crime}}
    QUALIFY row_number() OVER (
        PARTITION BY crime_id ORDER BY ingested_at DESC, batch_id DESC, place DESC
    ) = 1
)
SELECT latest.*,
    count(stored.crime_id) AS rows_replaced,
    CASE
        WHEN count(stored.crime_id) = 0 THEN 'inserted'
        WHEN bool_or(stored.outcome_status IS DISTINCT FROM latest.outcome_status)
            THEN 'outcome_changed'
        ELSE 'outcome_same'
    END AS action
FROM latest
LEFT JOIN raw_crime AS stored ON stored.crime_id = latest.crime_id
GROUP BY ALL
