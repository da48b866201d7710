SELECT merchant_id,
       strftime(event_time, '%Y-%m-%dT%H:00:00+00:00') AS window_start,
       strftime(event_time + INTERVAL 1 HOUR, '%Y-%m-%dT%H:00:00+00:00') AS window_end,
       sum(amount)::BIGINT AS total
FROM audit
WHERE NOT duplicate AND confirmed AND arrival_time <= date_trunc('hour', event_time) + INTERVAL 3780 SECOND
GROUP BY ALL
