WITH checked AS MATERIALIZED (SELECT * FROM {{checked_batches}} WHERE NOT archived)
SELECT batch_id, feed, unnest(violations, max_depth := 2) FROM checked
UNION ALL
SELECT batch_id, feed, if(http_status = 200, 'malformed', 'http'), '*', 0, NULL, NULL
FROM feed_responses
ANTI JOIN checked USING (batch_id)
