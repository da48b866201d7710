WITH reasons AS (
    SELECT *, CASE WHEN expired THEN 'too_late'
                   WHEN seq NOT IN (SELECT seq FROM deduplicated_feed) THEN 'duplicate'
                   WHEN NOT confirmed THEN 'not_confirmed' ELSE 'accepted' END AS reason
    FROM feed WHERE valid
)
SELECT seq, merchant_id, event_id, (epoch_us(arrival_time) - epoch_us(event_time)) / 1e6 AS delay_seconds,
       reason = 'accepted' AND late AS revision, reason
FROM reasons
