WITH marked AS (
    SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM feed WHERE valid
),
candidates AS (
    SELECT *, newest - to_seconds(delay_seconds) AS watermark
    FROM (SELECT unnest([0, 10, 30, 60, 120, 300, 900]) AS delay_seconds) LEFT JOIN marked ON valid
)
SELECT delay_seconds,
       count(seq) FILTER (watermark IS NULL OR watermark < closes) AS on_time,
       count(seq) FILTER (watermark >= closes AND watermark < expires_at) AS late,
       count(seq) FILTER (watermark >= expires_at) AS expired,
       sum(if(watermark >= expires_at AND confirmed, amount, 0))::BIGINT AS expired_amount
FROM candidates
GROUP BY ALL
