SELECT merchant_id, window_start, window_end, sum(amount)::BIGINT AS total
FROM deduplicated_feed
WHERE confirmed AND expires_at <= (SELECT max(source_watermark) FROM feed)
GROUP BY ALL
