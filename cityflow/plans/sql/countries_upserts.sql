-- The records that the daily countries load writes, each over the one before.
SELECT * FROM {{normalize_countries}} WHERE country_code IS NOT NULL AND country_name IS NOT NULL
