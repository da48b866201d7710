WITH copies AS (
    SELECT *, first_value(arrival_time) OVER (PARTITION BY merchant_id, event_id ORDER BY seq) AS first_arrival
    FROM audit
)
SELECT horizon_seconds,
       count(*) FILTER (arrival_time <= first_arrival + to_seconds(horizon_seconds)) AS caught,
       count(seq) - caught AS missed,
       caught / nullif(count(seq), 0) AS caught_share
FROM (SELECT unnest([0, 1, 10, 30, 60, 120, 180, 600, 3600, 86400]) AS horizon_seconds) LEFT JOIN copies ON duplicate
GROUP BY horizon_seconds
