WITH nulls AS (
    SELECT 'stg_weather' AS model, count(*) - count(COLUMNS(['forecast_at', 'location_city']))
    FROM {{stg_weather}}
    UNION ALL BY NAME
    SELECT 'stg_air_quality' AS model, count(*) - count(COLUMNS(['measured_at', 'parameter']))
    FROM {{stg_air_quality}}
    UNION ALL BY NAME
    SELECT 'stg_news' AS model, count(*) - count(COLUMNS(['article_id']))
    FROM {{stg_news}}
    UNION ALL BY NAME
    SELECT 'stg_countries' AS model, count(*) - count(COLUMNS(['country_code']))
    FROM {{stg_countries}}
    UNION ALL BY NAME
    SELECT 'stg_bikepoints' AS model, count(*) - count(COLUMNS(['station_id', 'snapshot_date']))
    FROM {{stg_bikepoints}}
    UNION ALL BY NAME
    SELECT 'stg_bank_holidays' AS model,
        count(*) - count(COLUMNS(['division', 'title', 'holiday_date']))
    FROM {{stg_bank_holidays}}
    UNION ALL BY NAME
    SELECT 'stg_crime' AS model, count(*) - count(COLUMNS(['crime_id']))
    FROM {{stg_crime}}
    UNION ALL BY NAME
    SELECT 'mart_city_conditions' AS model, count(*) - count(COLUMNS(['date']))
    FROM {{mart_city_conditions}}
    UNION ALL BY NAME
    SELECT 'mart_news_enriched' AS model, count(*) - count(COLUMNS(['article_id']))
    FROM {{mart_news_enriched}}
    UNION ALL BY NAME
    SELECT 'mart_safety_overview' AS model, count(*) - count(COLUMNS(['month_date']))
    FROM {{mart_safety_overview}}
),
repeats AS (SELECT * FROM {{unique_failures}}),
results AS (
    SELECT model, column_name, 'not_null' AS test, failures
    FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE (model)) INTO NAME column_name VALUE failures)
    UNION ALL
    SELECT 'stg_news', 'article_id', 'unique', count(*) FROM repeats WHERE model = 'stg_news'
    UNION ALL
    SELECT 'stg_countries', 'country_code', 'unique', count(*)
    FROM repeats WHERE model = 'stg_countries'
    UNION ALL
    SELECT 'stg_crime', 'crime_id', 'unique', count(*) FROM repeats WHERE model = 'stg_crime'
    UNION ALL
    SELECT 'mart_city_conditions', 'date', 'unique', count(*)
    FROM (SELECT date FROM {{mart_city_conditions}} GROUP BY date HAVING count(date) > 1)
)
SELECT *, failures = 0 AS passed FROM results
