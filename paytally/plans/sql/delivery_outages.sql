WITH hit AS (
    SELECT opens, closes, count(DISTINCT merchant_id) FILTER (too_late) AS affected,
           count(*) FILTER (too_late) AS events, sum(amount) FILTER (too_late) AS lost
    FROM audit
    WHERE confirmed AND NOT duplicate
    GROUP BY opens, closes
    HAVING affected >= 3 AND affected >= 0.6 * count(DISTINCT merchant_id)
),
gaps AS (
    SELECT *, opens > lag(opens) OVER (ORDER BY opens) + INTERVAL 5 MINUTE AS after_gap FROM hit
)
SELECT min(opens) AS outage_start, max(closes) AS outage_end, max(affected) AS peak_merchants,
       sum(events)::BIGINT AS lost_events, sum(lost)::BIGINT AS lost_amount
FROM (SELECT *, count(*) FILTER (after_gap) OVER (ORDER BY opens) AS outage FROM gaps)
GROUP BY outage
