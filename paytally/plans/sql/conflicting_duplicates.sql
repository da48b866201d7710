SELECT merchant_id, event_id, count(*) AS copies,
       count(DISTINCT event_time) AS distinct_times,
       count(DISTINCT [amount]) AS distinct_amounts,
       count(DISTINCT [status]) AS distinct_statuses,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM audit
GROUP BY ALL
HAVING distinct_times > 1 OR distinct_amounts > 1 OR distinct_statuses > 1
