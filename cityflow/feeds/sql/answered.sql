-- The successful responses with well-formed JSON, daily and archived together.
SELECT * EXCLUDE (payload, http_status), try_cast(payload AS JSON) AS body
FROM (
    SELECT false AS archived, * FROM feed_responses
    UNION ALL BY NAME
    SELECT true AS archived, * FROM archive_responses
)
WHERE http_status = 200 AND json_valid(payload)
