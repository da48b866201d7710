"""Input schemas, key columns and status values used across the library."""

RAW_PAYMENT_SCHEMA = (
    "seq BIGINT, event_id STRING, merchant_id STRING, event_time STRING, arrival_time STRING, "
    "amount BIGINT, status STRING"
)
FEED_PAYMENT_SCHEMA = (
    "seq BIGINT, event_id STRING, merchant_id STRING, event_time TIMESTAMP, arrival_time TIMESTAMP, "
    "amount BIGINT, status STRING, source_watermark TIMESTAMP"
)
FILE_LINE_SCHEMA = "file_name STRING, line_no BIGINT, line_text STRING"

TOTAL_SCHEMA = (
    "merchant_id STRING, window_start STRING, window_end STRING, total BIGINT"
)
WINDOW_RESULT_SCHEMA = f"seq BIGINT, {TOTAL_SCHEMA}"
STORED_TOTAL_SCHEMA = f"idempotency_key STRING, {TOTAL_SCHEMA}"
WRITE_ATTEMPT_SCHEMA = (
    f"seq BIGINT, {STORED_TOTAL_SCHEMA}, attempt INT, operation STRING"
)

PAYMENT_FIELDS = (
    "event_id",
    "merchant_id",
    "event_time",
    "arrival_time",
    "amount",
    "status",
)
TIME_FIELDS = ("event_time", "arrival_time")
TOTAL_FIELDS = ("merchant_id", "window_start", "window_end", "total")

# An event ID identifies a payment only within a merchant, so the key is composite.
PAYMENT_KEY = ("merchant_id", "event_id")
WINDOW_KEY = ("merchant_id", "window_start")

# Payment statuses. Matching is exact, without trimming or case folding.
CONFIRMED = "CONFIRMED"
PENDING = "PENDING"
REJECTED = "REJECTED"

# Write log operations: UPSERT for keyed sinks, POST for append-only sinks.
UPSERT = "UPSERT"
POST = "POST"
