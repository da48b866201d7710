SELECT idempotency_key, merchant_id, window_start, window_end, total, seq AS last_seq
FROM write_log
WHERE operation = 'UPSERT'
QUALIFY seq = max(seq) OVER (PARTITION BY idempotency_key)
