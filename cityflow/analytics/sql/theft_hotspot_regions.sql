WITH RECURSIVE hot AS (
    SELECT floor(lat * 1000)::BIGINT AS y, floor(lon * 1000)::BIGINT AS x,
        count(DISTINCT crime_id) AS cell_thefts
    FROM raw_crime
    WHERE category = 'bicycle-theft' AND lat BETWEEN 51 AND 52 AND lon BETWEEN -1 AND 0.5
    GROUP BY ALL
    HAVING cell_thefts >= 10
),
reached (y, x, origin) AS (
    SELECT y, x, [y, x] FROM hot
    UNION
    SELECT hot.y, hot.x, origin
    FROM reached
    JOIN hot ON abs(hot.y - reached.y) <= 1 AND abs(hot.x - reached.x) <= 1
)
SELECT anchor[1] AS anchor_y, anchor[2] AS anchor_x,
    count(*) AS cells, sum(cell_thefts)::BIGINT AS thefts, max(cell_thefts) AS peak_thefts
FROM hot
JOIN (SELECT y, x, min(origin) AS anchor FROM reached GROUP BY ALL) USING (y, x)
GROUP BY anchor
