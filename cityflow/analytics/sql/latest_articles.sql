SELECT
    row_number() OVER (ORDER BY published_at DESC, article_id, title, url, source_name) AS position,
    article_id, title, url, source_name, published_at
FROM raw_news
QUALIFY position <= 20
