SELECT merchant_id, span_start, span_start + INTERVAL 300 SECOND AS span_end,
       count(*) AS event_count, sum(amount)::BIGINT AS total
FROM (SELECT *, opens - to_minutes(unnest(range(5))) AS span_start FROM deduplicated_feed WHERE confirmed)
GROUP BY ALL
