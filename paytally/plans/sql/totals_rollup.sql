WITH placed AS (
    SELECT *, unnest(['merchant_hour', 'merchant_day', 'all_hour', 'all_day']) AS grain FROM minute_totals
)
SELECT grain, if(grain LIKE 'merchant%', merchant_id, NULL) AS merchant_id,
       if(grain LIKE '%hour', date_trunc('hour', opens), date_trunc('day', opens)) AS period_start,
       sum(events)::BIGINT AS accepted_events, count(*) AS minute_totals, sum(total)::BIGINT AS total
FROM placed
GROUP BY ALL
