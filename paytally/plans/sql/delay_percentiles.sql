WITH merchants AS (
    SELECT merchant_id, count(*) AS n, count(*) FILTER (delay_seconds < 0) AS negative_delays,
           list(delay_seconds ORDER BY delay_seconds) AS delays
    FROM audit WHERE NOT duplicate GROUP BY ALL
)
SELECT merchant_id, n AS event_count, negative_delays, delays[1] AS min_delay,
       delays[ceil(0.5 * n)::BIGINT] AS p50_delay, delays[ceil(0.95 * n)::BIGINT] AS p95_delay,
       delays[ceil(0.99 * n)::BIGINT] AS p99_delay, delays[n] AS max_delay
FROM merchants
