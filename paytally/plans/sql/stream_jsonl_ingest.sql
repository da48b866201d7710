SELECT file_name, event_id, merchant_id, event_time, arrival_time, amount, status
FROM valid_rows
WHERE origin = 'files'
