WITH RECURSIVE used AS (
    SELECT merchant_id, window_start, closes, arrival_time, amount FROM live_feed WHERE confirmed AND NOT late
),
timers AS (
    SELECT merchant_id, window_start, closes, 0 AS pane_index, min(arrival_time) + INTERVAL 10 SECOND AS fired_at
    FROM used GROUP BY merchant_id, window_start, closes
    UNION ALL
    SELECT merchant_id, window_start, closes, pane_index + 1, min(arrival_time) + INTERVAL 10 SECOND
    FROM timers JOIN used USING (merchant_id, window_start, closes)
    WHERE arrival_time >= fired_at
    GROUP BY merchant_id, window_start, closes, pane_index
),
clock AS (
    SELECT arrival_time AS tick, max(source_watermark) AS watermark FROM feed GROUP BY ALL
),
fired AS (
    SELECT * FROM timers ASOF JOIN clock ON fired_at > tick WHERE watermark < closes
)
SELECT merchant_id, window_start, pane_index, fired_at, sum(amount)::BIGINT AS total
FROM fired JOIN used USING (merchant_id, window_start)
WHERE arrival_time < fired_at
GROUP BY ALL
