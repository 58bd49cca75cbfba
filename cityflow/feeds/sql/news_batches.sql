-- The intact news responses, each with the list of its records.
WITH unpacked AS (
    SELECT *,
        [a FOR a IN json_extract(body, '$.articles[*]')
         IF (a ->> 'url') <> '' AND (a ->> 'title') <> ''] AS kept
    FROM {{answered}}
    WHERE feed = 'news'
      AND json_type(body) = 'OBJECT'
      AND coalesce(json_type(body, '$.articles'), 'NULL') IN ('ARRAY', 'NULL')
)
SELECT archived, batch_id, feed,
    [{
        ingested_at: ingested_at,
        article_id: md5(a ->> 'url'),
        title: a ->> 'title',
        description: a ->> 'description',
        url: a ->> 'url',
        published_at: try_cast(a ->> 'publishedAt' AS TIMESTAMPTZ),
        source_name: a ->> '$.source.name',
        _source: 'newsapi'
    } FOR a IN kept] AS records
FROM unpacked
WHERE list_count([a ->> 'publishedAt' FOR a IN kept])
    = list_count([r.published_at FOR r IN records])
