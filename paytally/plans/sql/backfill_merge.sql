WITH first_of_both AS (
    SELECT * FROM valid_rows WHERE origin IN ('log', 'backfill')
    QUALIFY row_number() OVER (PARTITION BY merchant_id, event_id ORDER BY origin = 'backfill', seq) = 1
)
SELECT merchant_id, window_start, window_end,
       (sum(amount) FILTER (origin = 'log'))::BIGINT AS previous_total,
       (sum(amount) FILTER (origin = 'backfill'))::BIGINT AS added_amount,
       sum(amount)::BIGINT AS total
FROM first_of_both
WHERE confirmed AND NOT too_late
GROUP BY ALL
HAVING added_amount IS NOT NULL
