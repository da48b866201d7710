SELECT merchant_id, event_time::DATE AS event_date, count(*) AS event_count,
       count(*) FILTER (reason = 'accepted') AS accepted,
       count(*) FILTER (reason = 'duplicate') AS duplicate,
       count(*) FILTER (reason = 'too_late') AS too_late,
       count(*) FILTER (reason = 'not_confirmed') AS not_confirmed,
       count(*) FILTER (reason = 'accepted' AND late) AS revisions,
       count(DISTINCT opens) FILTER (reason = 'accepted') AS totals_produced,
       sum(if(reason = 'accepted', amount, 0))::BIGINT AS accepted_amount
FROM audit
GROUP BY ALL
