SELECT merchant_id, instants[1] AS event_time, amount
FROM timed_rows
WHERE origin = 'log' AND status = 'CONFIRMED'
  AND merchant_id IS NOT NULL AND amount IS NOT NULL AND instants[1] IS NOT NULL
