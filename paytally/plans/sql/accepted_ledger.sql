SELECT merchant_id, event_id, seq, event_time::DATE AS event_date, event_time, amount, late AS revision
FROM audit
WHERE accepted
