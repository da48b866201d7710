SELECT merchant_id, window_start, sum(amount)::BIGINT AS gross_total,
       sum(if(duplicate, amount, 0))::BIGINT AS duplicate_amount,
       sum(if(too_late AND NOT duplicate, amount, 0))::BIGINT AS too_late_amount,
       sum(if(accepted, amount, 0))::BIGINT AS accepted_total
FROM audit
WHERE confirmed
GROUP BY ALL
HAVING bool_or(NOT accepted)
