SELECT seq, event_id, merchant_id, delay_seconds, duplicate, too_late, accepted, accepted AND late AS revision, reason
FROM audit
