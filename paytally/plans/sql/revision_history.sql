SELECT merchant_id, window_start, (count(*) FILTER (late) OVER so_far)::INT AS revision_no, seq, amount,
       (sum(amount) OVER so_far - amount)::BIGINT AS total_before,
       (sum(amount) OVER so_far)::BIGINT AS total_after
FROM audit
WHERE accepted
WINDOW so_far AS (PARTITION BY merchant_id, opens ORDER BY late, seq)
QUALIFY late
