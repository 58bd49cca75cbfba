SELECT batch_id, unnest(records, max_depth := 2) FROM {{bikepoints_batches}} WHERE NOT archived
