WITH ranked AS (
    SELECT merchant_id, greatest((epoch_us(arrival_time) - epoch_us(closes) + 999999) // 1000000, 0) AS needed,
           count(*) OVER (PARTITION BY merchant_id) AS confirmed_events,
           count(*) OVER (PARTITION BY merchant_id ORDER BY needed) AS kept
    FROM audit WHERE confirmed AND NOT duplicate
)
SELECT merchant_id, confirmed_events, min(needed) AS lateness_seconds, min(kept) AS kept_events
FROM ranked
WHERE kept >= 0.99 * confirmed_events
GROUP BY ALL
