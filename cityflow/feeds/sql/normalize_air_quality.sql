SELECT batch_id, unnest(records, max_depth := 2) FROM {{air_quality_batches}} WHERE NOT archived
