SELECT merchant_id, window_start, window_end, sum(amount)::BIGINT AS total
FROM audit
WHERE confirmed AND NOT too_late
GROUP BY ALL
