WITH counts AS (
    SELECT month_date, category, count(DISTINCT crime_id) AS incidents
    FROM {{stg_crime}}
    WHERE month_date IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
)
SELECT counts.*,
    100 * counts.incidents / sum(counts.incidents) OVER (PARTITION BY counts.month_date)
        AS share_pct,
    coalesce(one_back.incidents, 0) AS previous_incidents,
    100 * (counts.incidents - one_back.incidents) / one_back.incidents AS change_pct,
    (counts.incidents + previous_incidents + coalesce(two_back.incidents, 0)) / 3 AS mean_3_months
FROM counts
LEFT JOIN counts AS one_back
    ON one_back.category = counts.category
    AND one_back.month_date = counts.month_date - INTERVAL 1 MONTH
LEFT JOIN counts AS two_back
    ON two_back.category = counts.category
    AND two_back.month_date = counts.month_date - INTERVAL 2 MONTH
