SELECT file_name, line_no, event_id, merchant_id, event_time, arrival_time, amount, status FROM line_records
