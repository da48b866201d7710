WITH candidates AS (
    SELECT *,
           time_bucket(to_seconds(window_seconds), event_time, TIMESTAMP 'epoch') + to_seconds(window_seconds) AS ends,
           arrival_time <= ends + INTERVAL 120 SECOND AS kept
    FROM (SELECT unnest([10, 60, 300, 900, 3600]) AS window_seconds)
    LEFT JOIN audit ON confirmed AND NOT duplicate
)
SELECT window_seconds, count(DISTINCT (merchant_id, ends)) FILTER (kept) AS totals_produced,
       count(*) FILTER (kept) AS accepted_events, sum(if(kept, amount, 0))::BIGINT AS accepted_amount,
       count(*) FILTER (kept AND arrival_time >= ends) AS revisions, count(*) FILTER (NOT kept) AS lost_events
FROM candidates
GROUP BY ALL
