SELECT merchant_id || '|' || window_start AS idempotency_key, merchant_id, window_start,
       count(*) FILTER (too_late) AS corrections,
       (sum(amount) FILTER (accepted))::BIGINT AS published_total,
       sum(amount)::BIGINT AS corrected_total
FROM audit
WHERE confirmed AND NOT duplicate
GROUP BY ALL
HAVING corrections > 0
