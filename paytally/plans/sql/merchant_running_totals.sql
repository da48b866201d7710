SELECT merchant_id, window_start, total,
       (sum(total) OVER (PARTITION BY merchant_id, opens::DATE ORDER BY opens))::BIGINT AS day_to_date,
       (sum(total) OVER (PARTITION BY merchant_id ORDER BY opens RANGE INTERVAL 59 MINUTE PRECEDING))::BIGINT
           AS last_hour
FROM minute_totals
