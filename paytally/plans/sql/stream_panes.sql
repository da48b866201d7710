WITH steps AS (
    SELECT merchant_id, window_start, window_end, if(late, seq, NULL) AS late_seq, sum(amount) AS amount
    FROM live_feed WHERE confirmed GROUP BY ALL
)
SELECT merchant_id, window_start, window_end,
       (row_number() OVER so_far - 1)::INT AS pane_index,
       if(late_seq IS NULL, 'ON_TIME', 'LATE') AS timing,
       (sum(amount) OVER so_far)::BIGINT AS total
FROM steps
WINDOW so_far AS (PARTITION BY merchant_id, window_start ORDER BY late_seq NULLS FIRST)
