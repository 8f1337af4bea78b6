SELECT id AS quote_id, quote_no, registered_at, finished_at, (finished_at::DATE - registered_at::DATE)::INTEGER AS day_gap
FROM scoped_quotes WHERE phase IN (6, 7) AND is_early_close ORDER BY day_gap, id LIMIT 15
