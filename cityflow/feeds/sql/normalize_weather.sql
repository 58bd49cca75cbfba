SELECT batch_id, unnest(records, max_depth := 2) FROM {{weather_batches}} WHERE NOT archived
