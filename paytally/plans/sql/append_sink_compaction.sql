SELECT idempotency_key, merchant_id, window_start, window_end, total,
       count(*) OVER same_key AS posted_rows,
       (coalesce(sum(total) OVER same_key, 0) - coalesce(total, 0))::BIGINT AS overstatement
FROM write_log
WHERE operation = 'POST'
WINDOW same_key AS (PARTITION BY idempotency_key)
QUALIFY seq = max(seq) OVER same_key
