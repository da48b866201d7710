SELECT merchant_id, event_id, c.window_start, c.seq, c.amount, c.status,
       f.seq AS first_seq, f.window_start AS first_window_start
FROM audit c JOIN (FROM audit WHERE NOT duplicate) f USING (merchant_id, event_id)
WHERE c.opens <> f.opens
QUALIFY c.seq = min(c.seq) OVER (PARTITION BY merchant_id, event_id, c.opens)
