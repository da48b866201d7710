SELECT merchant_id, window_start, event_id, seq, amount
FROM live_feed
ANTI JOIN (FROM live_feed WHERE status IN ('CONFIRMED', 'REJECTED')) USING (merchant_id, window_start, event_id)
WHERE status = 'PENDING' AND expires_at <= (SELECT max(source_watermark) FROM feed)
QUALIFY seq = min(seq) OVER (PARTITION BY merchant_id, window_start, event_id)
