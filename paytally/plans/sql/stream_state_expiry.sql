SELECT merchant_id, window_start, expires_at,
       count(DISTINCT event_id) AS ids_cleared, count(*) - count(DISTINCT event_id) AS repeats_dropped
FROM live_feed
WHERE expires_at <= (SELECT max(source_watermark) FROM feed)
GROUP BY ALL
