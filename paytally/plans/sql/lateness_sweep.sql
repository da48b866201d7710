WITH candidates AS (
    SELECT *, arrival_time <= closes + to_seconds(lateness_seconds) AS kept
    FROM (SELECT unnest([0, 30, 60, 120, 180, 300, 900, 3600]) AS lateness_seconds)
    LEFT JOIN audit ON confirmed AND NOT duplicate
)
SELECT lateness_seconds,
       count(*) FILTER (kept) AS accepted_events, sum(if(kept, amount, 0))::BIGINT AS accepted_amount,
       count(*) FILTER (kept AND late) AS revisions,
       count(*) FILTER (NOT kept) AS lost_events, sum(if(NOT kept, amount, 0))::BIGINT AS lost_amount
FROM candidates
GROUP BY ALL
