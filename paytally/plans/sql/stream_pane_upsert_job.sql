SELECT merchant_id || '|' || window_start AS idempotency_key, merchant_id, window_start, window_end,
       sum(amount)::BIGINT AS total,
       if(bool_or(late), 'LATE', 'ON_TIME') AS timing,
       count(*) FILTER (late) AS late_panes
FROM deduplicated_feed
WHERE confirmed
GROUP BY ALL
