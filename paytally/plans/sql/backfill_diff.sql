SELECT merchant_id, event_id, b.seq AS backfill_seq, p.seq AS log_seq,
       CASE WHEN p.seq IS NULL THEN 'missing'
            WHEN (b.event_time, b.amount, b.status) IS NOT DISTINCT FROM (p.event_time, p.amount, p.status) THEN 'same'
            ELSE 'changed' END AS verdict
FROM (FROM audited_rows WHERE origin = 'backfill' AND NOT duplicate) b
LEFT JOIN (FROM audit WHERE NOT duplicate) p USING (merchant_id, event_id)
