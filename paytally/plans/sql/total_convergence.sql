WITH candidates AS (
    SELECT *, arrival_time <= closes + to_seconds(offset_seconds) AS known
    FROM (SELECT unnest(range(-50, 121, 10))::INT AS offset_seconds) LEFT JOIN audit ON accepted
),
windows AS (
    SELECT offset_seconds, merchant_id, opens, count(*) FILTER (known) AS events, sum(if(known, amount, 0)) AS amount,
           bool_and(known) AS complete
    FROM candidates GROUP BY ALL
)
SELECT offset_seconds, sum(events)::BIGINT AS known_events, sum(amount)::BIGINT AS known_amount,
       count(*) FILTER (events > 0) AS started_windows, count(*) FILTER (complete) AS complete_windows
FROM windows
GROUP BY ALL
