WITH rebuild AS (
    SELECT count(*) > 0 AS is_due FROM {{quality_report}} WHERE feed = 'crime' AND passed
),
crime AS (
    SELECT * FROM {{ingest_crime}} WHERE (FROM rebuild)
    UNION ALL BY NAME SELECT * FROM raw_crime WHERE NOT (FROM rebuild)
),
bikepoints AS (
    SELECT * FROM {{ingest_bikepoints}} WHERE (FROM rebuild)
    UNION ALL BY NAME SELECT * FROM raw_bikepoints WHERE NOT (FROM rebuild)
),
bank_holidays AS (
    SELECT * FROM {{ingest_bank_holidays}} WHERE (FROM rebuild)
    UNION ALL BY NAME SELECT * FROM raw_bank_holidays WHERE NOT (FROM rebuild)
)
SELECT * FROM (
    WITH raw_crime AS (FROM crime),
        raw_bikepoints AS (FROM bikepoints),
        raw_bank_holidays AS (FROM bank_holidays)
    SELECT * FROM {{incremental_safety_overview}}
)
