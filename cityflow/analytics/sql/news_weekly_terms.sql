WITH counts AS (
    SELECT week_start, term, count(DISTINCT article_id) AS articles
    FROM (
        SELECT date_trunc('week', published_at)::DATE AS week_start, article_id,
            unnest(regexp_split_to_array(lower(title), '\PL+')) AS term
        FROM raw_news
        WHERE published_at IS NOT NULL
    )
    WHERE length(term) >= 4
    GROUP BY ALL
),
changes AS (
    SELECT counts.*, coalesce(earlier.articles, 0) AS previous_articles
    FROM counts
    LEFT JOIN counts AS earlier
        ON earlier.term = counts.term AND earlier.week_start = counts.week_start - 7
)
SELECT week_start,
    row_number() OVER (PARTITION BY week_start ORDER BY previous_articles - articles, term)
        AS position,
    term, articles, previous_articles
FROM changes
QUALIFY position <= 10
