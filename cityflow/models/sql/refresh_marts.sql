SELECT 'stg_weather' AS model, 'view' AS kind, count(*) AS row_count FROM {{stg_weather}}
UNION ALL SELECT 'stg_air_quality', 'view', count(*) FROM {{stg_air_quality}}
UNION ALL SELECT 'stg_news', 'view', count(*) FROM {{stg_news}}
UNION ALL SELECT 'stg_countries', 'view', count(*) FROM {{stg_countries}}
UNION ALL SELECT 'stg_bikepoints', 'view', count(*) FROM {{stg_bikepoints}}
UNION ALL SELECT 'stg_bank_holidays', 'view', count(*) FROM {{stg_bank_holidays}}
UNION ALL SELECT 'stg_crime', 'view', count(*) FROM {{stg_crime}}
UNION ALL SELECT 'mart_city_conditions', 'table', count(*) FROM {{mart_city_conditions}}
UNION ALL SELECT 'mart_news_enriched', 'table', count(*) FROM {{mart_news_enriched}}
UNION ALL SELECT 'mart_safety_overview', 'table', count(*) FROM {{mart_safety_overview}}
