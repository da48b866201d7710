WITH windows AS (
    SELECT merchant_id, opens, closes, count(*) AS events, sum(amount) AS amount,
           opens > lag(opens) OVER (PARTITION BY merchant_id ORDER BY opens) + INTERVAL 5 MINUTE AS after_gap
    FROM audit WHERE confirmed AND reason = 'too_late' GROUP BY merchant_id, opens, closes
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY merchant_id ORDER BY opens) AS episode FROM windows
)
SELECT merchant_id, min(opens) AS episode_start, max(closes) AS episode_end, count(*) AS window_count,
       sum(events)::BIGINT AS lost_events, sum(amount)::BIGINT AS lost_amount
FROM numbered
GROUP BY merchant_id, episode
