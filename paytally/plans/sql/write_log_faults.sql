WITH first_logged AS (
    SELECT merchant_id, window_start, total, operation, attempt, min(seq) AS seq FROM write_log GROUP BY ALL
)
SELECT w.seq, idempotency_key, w.attempt,
       idempotency_key IS DISTINCT FROM w.merchant_id || '|' || w.window_start AS wrong_key,
       w.attempt > 1 AND p.seq IS NULL AS missing_previous
FROM write_log w
LEFT JOIN first_logged p
  ON p.seq < w.seq AND p.attempt = w.attempt - 1 AND p.operation = w.operation
 AND p.merchant_id IS NOT DISTINCT FROM w.merchant_id
 AND p.window_start IS NOT DISTINCT FROM w.window_start
 AND p.total IS NOT DISTINCT FROM w.total
WHERE wrong_key OR missing_previous
