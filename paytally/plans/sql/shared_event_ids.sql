SELECT event_id, count(DISTINCT merchant_id) AS merchants, count(*) AS deliveries,
       arg_min(merchant_id, seq) AS first_merchant_id
FROM audit
GROUP BY ALL
HAVING merchants > 1
