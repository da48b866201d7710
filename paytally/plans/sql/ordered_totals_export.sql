SELECT row_number() OVER (ORDER BY merchant_id, opens) AS row_no, merchant_id, window_start, window_end, total
FROM minute_totals
