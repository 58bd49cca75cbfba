SELECT ingested_at, article_id, title, description, url, published_at, source_name, _source,
    published_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AS is_recent
FROM raw_news
