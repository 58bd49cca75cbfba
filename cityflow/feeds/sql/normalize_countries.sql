SELECT batch_id, unnest(records, max_depth := 2) FROM {{countries_batches}} WHERE NOT archived
