WITH kept AS (
    SELECT * FROM audit
    QUALIFY row_number() OVER (PARTITION BY merchant_id, opens, event_id ORDER BY arrival_time, seq) = 1
)
SELECT merchant_id || '|' || window_start AS idempotency_key, merchant_id, window_start, window_end,
       sum(amount)::BIGINT AS total
FROM kept
WHERE confirmed AND NOT too_late
GROUP BY ALL
