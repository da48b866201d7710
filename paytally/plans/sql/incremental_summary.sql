WITH first_applied AS (
    SELECT * FROM audit
    QUALIFY row_number() OVER (PARTITION BY merchant_id, event_id ORDER BY arrival_time::DATE, seq) = 1
)
SELECT merchant_id, window_start, window_end, sum(amount)::BIGINT AS total, max(arrival_time::DATE) AS last_load
FROM first_applied
WHERE confirmed AND NOT too_late
GROUP BY ALL
