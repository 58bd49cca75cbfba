SELECT batch_id, unnest(records, max_depth := 2) FROM {{crime_batches}} WHERE NOT archived
