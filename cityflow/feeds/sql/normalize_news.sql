SELECT batch_id, unnest(records, max_depth := 2) FROM {{news_batches}} WHERE NOT archived
