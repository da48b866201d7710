WITH hours AS (
    SELECT date_trunc('hour', opens) AS hour_start, merchant_id, sum(total)::BIGINT AS total
    FROM minute_totals GROUP BY ALL
)
SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY total DESC, merchant_id))::INT AS place,
       merchant_id, total
FROM hours
QUALIFY place <= 10
