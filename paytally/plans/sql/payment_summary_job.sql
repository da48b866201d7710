SELECT merchant_id, window_start, window_end, sum(amount)::BIGINT AS total
FROM audited_rows
WHERE origin = 'files' AND accepted
GROUP BY ALL
