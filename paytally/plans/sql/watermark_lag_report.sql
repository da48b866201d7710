SELECT date_trunc('hour', arrival_time) AS arrival_hour, count(*) AS deliveries,
       avg(epoch_us(arrival_time) - epoch_us(source_watermark)) / 1e6 AS mean_lag_seconds,
       max(epoch_us(arrival_time) - epoch_us(source_watermark)) / 1e6 AS max_lag_seconds,
       count(*) FILTER (event_time < source_watermark) AS behind,
       count(*) FILTER (expired) AS expired
FROM feed
GROUP BY ALL
