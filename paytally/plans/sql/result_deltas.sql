SELECT seq, idempotency_key, total, lag(total) OVER (PARTITION BY idempotency_key ORDER BY seq) AS previous_total,
       total - coalesce(previous_total, 0) AS delta
FROM keyed_results
WHERE total IS NOT NULL
QUALIFY previous_total IS NULL OR delta <> 0
