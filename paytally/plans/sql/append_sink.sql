SELECT idempotency_key, merchant_id, window_start, window_end, total
FROM (SELECT *, unnest([1, 2]) AS attempt FROM keyed_results)
