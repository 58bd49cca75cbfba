-- The records that the daily news load adds. A kept article can't break a rule.
SELECT *
FROM {{normalize_news}}
ANTI JOIN raw_news USING (article_id)
QUALIFY rank() OVER (PARTITION BY article_id ORDER BY ingested_at, batch_id) = 1
