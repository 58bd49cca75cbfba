SELECT news.* EXCLUDE (_source, country_code), news._source, country_name, region, population
FROM (SELECT *, 'GB' AS country_code FROM {{stg_news}}) AS news
JOIN raw_countries USING (country_code)
ORDER BY published_at DESC NULLS LAST
