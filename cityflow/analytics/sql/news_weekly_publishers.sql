WITH publishers AS (
    SELECT date_trunc('week', published_at)::DATE AS week_start, source_name,
        count(DISTINCT article_id) AS articles, max(published_at) AS latest_published_at
    FROM raw_news
    WHERE published_at IS NOT NULL
    GROUP BY ALL
)
SELECT week_start, source_name, articles,
    100 * articles / sum(articles) OVER (PARTITION BY week_start) AS share_pct,
    rank() OVER (PARTITION BY week_start ORDER BY articles DESC) AS week_rank,
    latest_published_at
FROM publishers
