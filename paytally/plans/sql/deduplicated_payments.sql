SELECT merchant_id, event_id, seq, event_time, arrival_time, amount, status,
       count(*) OVER (PARTITION BY merchant_id, event_id) AS copies
FROM audit
QUALIFY NOT duplicate
