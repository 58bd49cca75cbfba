SELECT batch_id, feed,
    strlen(payload) AS payload_bytes,
    md5(payload) AS payload_md5,
    coalesce(json_type(try_cast(payload AS JSON)) IN ('OBJECT', 'ARRAY'), false) AS is_json
FROM feed_responses
WHERE payload <> ''
