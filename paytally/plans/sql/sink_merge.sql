SELECT idempotency_key, r.merchant_id, r.window_start, r.window_end, r.total,
       CASE WHEN s.idempotency_key IS NULL THEN 'inserted'
            WHEN (r.merchant_id, r.window_start, r.window_end, r.total)
                 IS NOT DISTINCT FROM (s.merchant_id, s.window_start, s.window_end, s.total) THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM last_results r LEFT JOIN stored_totals s USING (idempotency_key)
UNION ALL
SELECT idempotency_key, merchant_id, window_start, window_end, total, 'untouched'
FROM stored_totals ANTI JOIN last_results USING (idempotency_key)
