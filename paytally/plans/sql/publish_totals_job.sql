SELECT merchant_id || '|' || window_start AS idempotency_key, merchant_id, window_start, window_end, total,
       2::BIGINT AS attempts_logged
FROM minute_totals
