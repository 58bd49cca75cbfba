SELECT 'stg_news' AS model, 'article_id' AS column_name, article_id AS key_value,
    count(*) AS row_count, count(DISTINCT raw_news) AS distinct_rows
FROM raw_news GROUP BY article_id HAVING count(article_id) > 1
UNION ALL
SELECT 'stg_countries', 'country_code', country_code, count(*), count(DISTINCT raw_countries)
FROM raw_countries GROUP BY country_code HAVING count(country_code) > 1
UNION ALL
SELECT 'stg_crime', 'crime_id', crime_id::VARCHAR, count(*), count(DISTINCT raw_crime)
FROM raw_crime GROUP BY crime_id HAVING count(crime_id) > 1
