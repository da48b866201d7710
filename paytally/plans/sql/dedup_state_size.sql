WITH entries AS (
    SELECT expires_at, date_trunc('minute', min(arrival_time)) AS added_in
    FROM live_feed GROUP BY merchant_id, event_id, expires_at
),
cohorts AS (
    SELECT expires_at, added_in, count(*) AS ids FROM entries GROUP BY ALL
),
minutes AS (
    SELECT date_trunc('minute', arrival_time) AS arrival_minute,
           max(max(source_watermark)) OVER (ORDER BY arrival_minute) AS watermark
    FROM feed GROUP BY arrival_minute
)
SELECT arrival_minute, sum(if(expires_at > watermark, ids, 0))::BIGINT AS held,
       coalesce(sum(ids), 0)::BIGINT AS held_without_expiry
FROM minutes LEFT JOIN cohorts ON added_in <= arrival_minute
GROUP BY ALL
