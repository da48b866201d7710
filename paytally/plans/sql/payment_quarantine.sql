SELECT seq, event_id, merchant_id, event_time, arrival_time, amount, status, problem
FROM checked_rows
WHERE origin = 'log' AND problem IS NOT NULL
