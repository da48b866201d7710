SELECT idempotency_key, merchant_id, window_start, count(*) AS emissions,
       count(DISTINCT window_end) > 1 AS mixed_ends,
       count(*) OVER (PARTITION BY merchant_id, regexp_replace(window_start, 'Z$', '+00:00')) > 1 AS split_window
FROM keyed_results
GROUP BY idempotency_key, merchant_id, window_start
QUALIFY mixed_ends OR split_window
