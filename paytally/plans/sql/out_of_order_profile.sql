WITH marked AS (
    SELECT *, max(event_time) OVER (
        PARTITION BY merchant_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM audit
)
SELECT merchant_id, count(*) AS event_count, count(*) FILTER (event_time < mark) AS out_of_order,
       count(*) FILTER (opens < date_trunc('minute', mark)) AS earlier_window,
       max(if(event_time < mark, epoch_us(mark) - epoch_us(event_time), 0)) / 1e6 AS max_behind_seconds
FROM marked
GROUP BY ALL
