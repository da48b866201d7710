SELECT seq, event_id, merchant_id, event_time, arrival_time, amount, status,
       opens AS window_start, closes AS window_end, delay_seconds
FROM audit
