WITH medians AS (
    SELECT merchant_id, list(total ORDER BY total)[(count(*) + 1) // 2] AS median_total
    FROM minute_totals GROUP BY merchant_id HAVING count(*) >= 20
),
deviations AS (
    SELECT *, abs(total::HUGEINT - median_total) AS deviation FROM minute_totals JOIN medians USING (merchant_id)
),
spreads AS (
    SELECT merchant_id, list(deviation ORDER BY deviation)[(count(*) + 1) // 2] AS spread
    FROM deviations GROUP BY merchant_id
)
SELECT merchant_id, window_start, total, median_total, spread::BIGINT AS median_deviation
FROM deviations JOIN spreads USING (merchant_id)
WHERE spread > 0 AND deviation > 10 * spread
