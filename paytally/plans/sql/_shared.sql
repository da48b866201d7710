-- Definitions that every statement in this folder can use. All times are UTC, without a zone.
WITH json_lines AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN line_text END AS doc FROM payment_lines
),
line_fields AS (
    SELECT file_name, line_no, line_text, doc,
           row_number() OVER (ORDER BY file_name, line_no) AS seq,
           doc ->> '$.event_id' AS event_id,
           doc ->> '$.merchant_id' AS merchant_id,
           doc ->> '$.event_time' AS event_time,
           doc ->> '$.arrival_time' AS arrival_time,
           CASE WHEN regexp_full_match(doc ->> '$.amount', '-?[0-9]+') THEN try_cast(doc ->> '$.amount' AS BIGINT)
                WHEN json_type(doc, '$.amount') = 'DOUBLE'
                THEN try_cast(trunc(try_cast(doc ->> '$.amount' AS DOUBLE)) AS BIGINT) END AS amount,
           doc ->> '$.status' AS status
    FROM json_lines
),
line_records AS (
    SELECT file_name, line_no, seq, event_id, merchant_id, event_time, arrival_time, amount, status
    FROM line_fields
    WHERE json_type(doc) = 'OBJECT'
      AND (event_id IS NULL OR json_type(doc, '$.event_id') = 'VARCHAR')
      AND (merchant_id IS NULL OR json_type(doc, '$.merchant_id') = 'VARCHAR')
      AND (event_time IS NULL OR json_type(doc, '$.event_time') = 'VARCHAR')
      AND (arrival_time IS NULL OR json_type(doc, '$.arrival_time') = 'VARCHAR')
      AND (status IS NULL OR json_type(doc, '$.status') = 'VARCHAR')
      AND (amount IS NOT NULL OR (doc ->> '$.amount') IS NULL)
),
raw_rows AS NOT MATERIALIZED (
    SELECT 'log' AS origin, * FROM payments
    UNION ALL BY NAME SELECT DISTINCT 'backfill' AS origin, * FROM payment_backfill
    UNION ALL BY NAME SELECT 'files' AS origin, * FROM line_records
),
timed_rows AS NOT MATERIALIZED (
    SELECT *, [
        CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d([.,]\d+)?)?Z')
                  AND t[:4] <> '0000'
             THEN try_cast(t[:16] || ':' || rpad(rtrim(t[18:19], 'Z'), 2, '0')
                           || '.' || rpad(rtrim(t[21:26], 'Z'), 6, '0') AS TIMESTAMP) END
        FOR t IN [event_time, arrival_time]] AS instants
    FROM raw_rows
),
checked_rows AS NOT MATERIALIZED (
    SELECT *, CASE WHEN event_id IS NULL THEN 'no_event_id'
                   WHEN merchant_id IS NULL THEN 'no_merchant_id'
                   WHEN instants[1] IS NULL THEN 'bad_event_time'
                   WHEN instants[2] IS NULL THEN 'bad_arrival_time'
                   WHEN amount IS NULL AND status = 'CONFIRMED' THEN 'no_amount' END AS problem
    FROM timed_rows
),
valid_rows AS NOT MATERIALIZED (
    SELECT *, date_trunc('minute', event_time) AS opens, opens + INTERVAL 60 SECOND AS closes,
           strftime(opens, '%Y-%m-%dT%H:%M:%S+00:00') AS window_start,
           strftime(closes, '%Y-%m-%dT%H:%M:%S+00:00') AS window_end,
           (epoch_us(arrival_time) - epoch_us(event_time)) / 1e6 AS delay_seconds,
           status IS NOT DISTINCT FROM 'CONFIRMED' AS confirmed,
           arrival_time >= closes AS late,
           arrival_time > closes + INTERVAL 120 SECOND AS too_late
    FROM (SELECT * REPLACE (instants[1] AS event_time, instants[2] AS arrival_time) FROM checked_rows)
    WHERE problem IS NULL
),
audited_rows AS NOT MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY origin, merchant_id, event_id ORDER BY seq) > 1 AS duplicate,
           CASE WHEN duplicate THEN 'duplicate' WHEN too_late THEN 'too_late'
                WHEN NOT confirmed THEN 'not_confirmed' ELSE 'accepted' END AS reason,
           reason = 'accepted' AS accepted
    FROM valid_rows
),
audit AS (
    SELECT * FROM audited_rows WHERE origin = 'log'
),
minute_totals AS (
    SELECT merchant_id, opens, window_start, window_end, count(*) AS events, sum(amount)::BIGINT AS total
    FROM audit WHERE accepted GROUP BY ALL
),
feed AS (
    SELECT *, date_trunc('minute', event_time) AS opens, opens + INTERVAL 60 SECOND AS closes,
           closes + INTERVAL 120 SECOND AS expires_at,
           strftime(opens, '%Y-%m-%dT%H:%M:%S+00:00') AS window_start,
           strftime(closes, '%Y-%m-%dT%H:%M:%S+00:00') AS window_end,
           status IS NOT DISTINCT FROM 'CONFIRMED' AS confirmed,
           event_id IS NOT NULL AND merchant_id IS NOT NULL AND event_time IS NOT NULL
               AND (amount IS NOT NULL OR NOT confirmed) AS valid,
           source_watermark >= closes AS late,
           source_watermark >= expires_at AS expired
    FROM (
        SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time,
                          make_timestamp(epoch_us(arrival_time)) AS arrival_time,
                          make_timestamp(epoch_us(source_watermark)) AS source_watermark)
        FROM payment_feed
    )
),
live_feed AS (
    SELECT * FROM feed WHERE valid AND NOT expired
),
deduplicated_feed AS (
    SELECT * FROM live_feed QUALIFY row_number() OVER (PARTITION BY merchant_id, opens, event_id ORDER BY seq) = 1
),
keyed_results AS (
    SELECT merchant_id || '|' || window_start AS idempotency_key, *
    FROM window_results WHERE merchant_id IS NOT NULL AND window_start IS NOT NULL
),
last_results AS (
    SELECT * FROM keyed_results QUALIFY row_number() OVER (PARTITION BY idempotency_key ORDER BY seq DESC) = 1
)
