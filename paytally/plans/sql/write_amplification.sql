SELECT merchant_id, operation, count(*) AS writes, count(*) FILTER (attempt > 1) AS retries,
       count(DISTINCT idempotency_key) AS key_count, max(attempt) AS max_attempt, writes / key_count AS writes_per_key
FROM write_log
WHERE merchant_id IS NOT NULL
GROUP BY merchant_id, operation
