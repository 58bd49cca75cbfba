SELECT batch_id, unnest(records, max_depth := 2) FROM {{bank_holidays_batches}} WHERE NOT archived
