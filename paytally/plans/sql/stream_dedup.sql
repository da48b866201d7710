SELECT seq, merchant_id, window_start, event_id, event_time, arrival_time, amount, status FROM deduplicated_feed
