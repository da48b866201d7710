SELECT idempotency_key, merchant_id, window_start, window_end, total FROM last_results
