"""UTC time expressions. They operate on epoch microseconds, so they are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from paytally.functions.reuse import reusable

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400

# ISO-8601 calendar date and time with a trailing Z. Seconds and fractional seconds are optional.
UTC_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:[.,]\d+)?)?Z\z"
_LENGTH_WITHOUT_SECONDS = len("2025-03-03T13:00Z")


def is_utc_timestamp(text: Column) -> Column:
    """Check whether `text` is an ISO-8601 UTC timestamp with a valid date. Spark's own cast is far more lenient."""
    return text.try_cast("date").isNotNull() & text.rlike(UTC_TIMESTAMP_PATTERN)


def parse_utc_timestamp(text: Column) -> Column:
    """Parse `text` as a timestamp, truncated to microseconds. Only meaningful where `is_utc_timestamp` is true."""
    with_seconds = F.replace(text, F.lit("Z"), F.lit(":00Z"))
    with_decimal_point = F.replace(text, F.lit(","), F.lit("."))
    lacks_seconds = F.octet_length(text) == _LENGTH_WITHOUT_SECONDS
    return (
        F.when(lacks_seconds, with_seconds)
        .otherwise(with_decimal_point)
        .try_cast("timestamp")
    )


@reusable
def to_utc_text(instant: Column | str) -> Column:
    """Format a whole-second timestamp as an ISO-8601 string such as `2025-03-03T13:00:00+00:00`."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_string = F.timestamp_add("SECOND", F.unix_seconds(instant), epoch).cast(
        "string"
    )
    return F.concat(F.replace(utc_string, F.lit(" "), F.lit("T")), F.lit("+00:00"))


@reusable
def floor_to(instant: Column | str, seconds: Column | int) -> Column:
    """Round `instant` down to a multiple of `seconds` since the epoch. Also correct for timestamps before 1970."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(micros - F.pmod(micros, _seconds_to_micros(seconds)))


@reusable
def plus_seconds(instant: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to `instant`."""
    return F.timestamp_micros(F.unix_micros(instant) + _seconds_to_micros(seconds))


@reusable
def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


@reusable
def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


@reusable
def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start`, rounded up to whole seconds."""
    return -F.unix_seconds(F.timestamp_micros(micros_between(end, start)))


@reusable
def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of `instant`."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / DAY).cast("int"))


@reusable
def utc_hour(instant: Column | str) -> Column:
    """Return the UTC hour of day of `instant`, from 0 to 23."""
    return F.floor(F.pmod(F.unix_seconds(instant), DAY) / HOUR).cast("int")


@reusable
def start_of(day: date) -> Column:
    """Return the timestamp of midnight UTC at the start of `day`."""
    return F.lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")


def _seconds_to_micros(seconds: Column | int) -> Column | int:
    return (
        seconds if isinstance(seconds, int) else seconds.cast("bigint")
    ) * MICROS_PER_SECOND
