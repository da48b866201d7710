SELECT merchant_id,
       strftime(instants[1], '%Y-%m-%dT%H:%M:00+00:00') AS window_start,
       strftime(instants[1] + INTERVAL 1 MINUTE, '%Y-%m-%dT%H:%M:00+00:00') AS window_end,
       sum(amount)::BIGINT AS total
FROM timed_rows
WHERE origin = 'log' AND status = 'CONFIRMED'
  AND merchant_id IS NOT NULL AND amount IS NOT NULL AND instants[1] IS NOT NULL
GROUP BY ALL
