SELECT merchant_id, window_start, window_end, total FROM minute_totals
