WITH sums AS (
    SELECT table_name, started_at::DATE AS run_date, sum(rows_inserted)::BIGINT AS total
    FROM ingest_runs
    GROUP BY ALL
),
calendar AS (
    SELECT table_name,
        unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM sums
    GROUP BY table_name
),
compared AS (
    SELECT table_name, run_date, coalesce(total, 0) AS rows_inserted,
        if(count(*) OVER week = 7, quantile_disc(coalesce(total, 0), 0.5) OVER week, NULL)
            AS baseline
    FROM calendar
    LEFT JOIN sums USING (table_name, run_date)
    WINDOW week AS (
        PARTITION BY table_name ORDER BY run_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
)
SELECT *,
    CASE
        WHEN baseline IS NULL THEN 'unknown'
        WHEN rows_inserted < baseline / 2 THEN 'low'
        WHEN rows_inserted > baseline * 2 THEN 'high'
        ELSE 'normal'
    END AS verdict
FROM compared
