WITH streamed AS (
    SELECT merchant_id, window_start, sum(amount)::BIGINT AS stream_total
    FROM deduplicated_feed WHERE confirmed GROUP BY ALL
),
batched AS (
    SELECT merchant_id, window_start, sum(amount)::BIGINT AS batch_total
    FROM (FROM feed WHERE valid QUALIFY seq = min(seq) OVER (PARTITION BY merchant_id, event_id))
    WHERE confirmed AND arrival_time <= expires_at
    GROUP BY ALL
)
SELECT merchant_id, window_start, stream_total, batch_total
FROM streamed FULL JOIN batched USING (merchant_id, window_start)
WHERE stream_total IS DISTINCT FROM batch_total
