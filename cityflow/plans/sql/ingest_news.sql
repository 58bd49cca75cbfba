SELECT * EXCLUDE (batch_id) FROM {{news_inserts}}
UNION ALL BY NAME
SELECT * FROM raw_news
