WITH loaded (table_name, ingested_at, merge_key) AS (
    SELECT 'raw_weather', ingested_at, json_array(forecast_date, location_city)
    FROM {{ingest_weather}}
    UNION ALL
    SELECT 'raw_air_quality', ingested_at, json_array(location_id, parameter, measured_at)
    FROM {{ingest_air_quality}}
    UNION ALL
    SELECT 'raw_news', ingested_at, json_array(article_id) FROM {{ingest_news}}
    UNION ALL
    SELECT 'raw_countries', ingested_at, json_array(country_code) FROM {{ingest_countries}}
    UNION ALL
    SELECT 'raw_bikepoints', ingested_at, json_array(station_id, snapshot_date)
    FROM {{ingest_bikepoints}}
    UNION ALL
    SELECT 'raw_bank_holidays', ingested_at, json_array(division, holiday_date, title)
    FROM {{ingest_bank_holidays}}
    UNION ALL
    SELECT 'raw_crime', ingested_at, json_array(crime_id) FROM {{ingest_crime}}
)
SELECT table_name, ingested_at::DATE AS ingest_date,
    count(*) AS row_count, count(DISTINCT merge_key) AS distinct_keys
FROM loaded
GROUP BY ALL
