SELECT merchant_id, event_id, f.seq AS first_seq, f.reason AS first_reason, c.seq AS masked_seq, c.amount
FROM audit c JOIN (FROM audit WHERE NOT duplicate AND NOT accepted) f USING (merchant_id, event_id)
WHERE c.confirmed AND NOT c.too_late
QUALIFY c.seq = min(c.seq) OVER (PARTITION BY merchant_id, event_id)
