SELECT table_name, ingested_at::DATE AS ingest_date, count(*) AS row_count
FROM (
    SELECT 'raw_weather' AS table_name, ingested_at FROM raw_weather
    UNION ALL SELECT 'raw_air_quality', ingested_at FROM raw_air_quality
    UNION ALL SELECT 'raw_news', ingested_at FROM raw_news
    UNION ALL SELECT 'raw_countries', ingested_at FROM raw_countries
    UNION ALL SELECT 'raw_bikepoints', ingested_at FROM raw_bikepoints
    UNION ALL SELECT 'raw_bank_holidays', ingested_at FROM raw_bank_holidays
    UNION ALL SELECT 'raw_crime', ingested_at FROM raw_crime
)
GROUP BY ALL
ORDER BY ingest_date DESC, table_name
