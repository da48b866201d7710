SELECT seq, merchant_id, event_id, event_time, amount, status, window_start,
       (epoch_us(source_watermark) - epoch_us(expires_at)) / 1e6 AS overdue_seconds
FROM feed
WHERE valid AND expired
