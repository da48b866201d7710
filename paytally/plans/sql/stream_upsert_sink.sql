SELECT idempotency_key, merchant_id, window_start, window_end, total, seq AS last_seq FROM last_results
UNION ALL
SELECT idempotency_key, merchant_id, window_start, window_end, total, NULL
FROM stored_totals ANTI JOIN last_results USING (idempotency_key)
