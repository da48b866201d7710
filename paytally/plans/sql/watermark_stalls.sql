SELECT source_watermark, min(arrival_time) AS first_arrival,
       (epoch_us(max(arrival_time)) - epoch_us(first_arrival)) / 1e6 AS stalled_seconds, count(*) AS deliveries
FROM feed
GROUP BY source_watermark
HAVING stalled_seconds >= 60
