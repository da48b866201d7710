"""Split payments into valid and invalid rows, and parse their time columns."""

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampNTZType, TimestampType

from paytally.functions.reuse import reusable
from paytally.functions.times import is_utc_timestamp, parse_utc_timestamp
from paytally.schemas import CONFIRMED, TIME_FIELDS


class InvalidInputError(ValueError):
    """Raised for unusable input, or in strict mode for input that would otherwise be quarantined."""


class TimeColumn(NamedTuple):
    """Expressions for a time column: a validity check (`usable`) and the parsed timestamp (`instant`) if valid."""

    usable: Column
    instant: Column


class _ValidationChecks(NamedTuple):
    all_met: Column
    first_problem: Column


@reusable
def is_confirmed() -> Column:
    """Check whether the status is exactly CONFIRMED. A null status evaluates to false."""
    return F.col("status").eqNullSafe(CONFIRMED)


@reusable
def whole_amount() -> Column:
    """Cast `amount` to BIGINT, truncating toward zero. The result is null if the cast fails."""
    return F.col("amount").try_cast("bigint")


def parse_time_column(payments_df: DataFrame, name: str) -> TimeColumn:
    """Build the validation and parsing expressions for a UTC string or timestamp column. Other types raise an error."""
    return _parse_time_by_type(name, payments_df.schema[name].dataType)


def is_valid(payments_df: DataFrame) -> Column:
    """Check whether a row has both ids, valid event and arrival times, and an amount if it is confirmed."""
    return _get_checks(payments_df).all_met


def first_problem(payments_df: DataFrame) -> Column:
    """Return the error code of the first validation rule that a row fails, or null for a valid row."""
    return _get_checks(payments_df).first_problem


def invalid_payments(payments_df: DataFrame) -> DataFrame:
    """Return the rows that fail validation with their original values and an error code in `problem`."""
    return payments_df.filter(~is_valid(payments_df)).withColumn(
        "problem", first_problem(payments_df)
    )


def valid_payments(payments_df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return the valid rows of a batch or streaming DataFrame, with parsed timestamps and integer amounts.

    With `strict` (batch only), validation runs eagerly and any invalid row raises `InvalidInputError`.
    """
    if strict:
        raise_if_invalid(invalid_payments(payments_df))
    valid_df = payments_df.filter(is_valid(payments_df))
    timestamp_cols = {
        name: parse_time_column(payments_df, name).instant for name in TIME_FIELDS
    }
    return valid_df.withColumns(timestamp_cols | {"amount": whole_amount()})


def raise_if_invalid(invalid_df: DataFrame) -> None:
    """Raise `InvalidInputError` with the details of one row if `invalid_df` is not empty."""
    invalid_row = invalid_df.first()
    if invalid_row is not None:
        details = ", ".join(
            f"{name}={value!r}"
            for name, value in invalid_row.asDict().items()
            if name != "problem"
        )
        raise InvalidInputError(f"invalid input ({invalid_row.problem}): {details}")


@reusable
def _parse_time_by_type(name: str, data_type: DataType) -> TimeColumn:
    column = F.col(name)
    if isinstance(data_type, StringType):
        return TimeColumn(is_utc_timestamp(column), parse_utc_timestamp(column))
    if isinstance(data_type, TimestampType):
        return TimeColumn(column.isNotNull(), column)
    if isinstance(data_type, TimestampNTZType):
        raise ValueError(f"{name} has no time zone, so it names no instant")
    raise TypeError(
        f"{name} must be a timestamp or UTC text, not {data_type.simpleString()}"
    )


def _get_checks(payments_df: DataFrame) -> _ValidationChecks:
    return _build_checks(*(payments_df.schema[name].dataType for name in TIME_FIELDS))


@reusable
def _build_checks(
    event_time_type: DataType, arrival_time_type: DataType
) -> _ValidationChecks:
    """Build the payment validation checks. Each rule is keyed by the error code reported when it fails."""
    rules = {
        "no_event_id": F.isnotnull("event_id"),
        "no_merchant_id": F.isnotnull("merchant_id"),
        "bad_event_time": _parse_time_by_type("event_time", event_time_type).usable,
        "bad_arrival_time": _parse_time_by_type(
            "arrival_time", arrival_time_type
        ).usable,
        "no_amount": F.isnotnull(whole_amount()) | ~is_confirmed(),
    }
    error_cols = (
        F.when(~condition, error_code) for error_code, condition in rules.items()
    )
    return _ValidationChecks(reduce(and_, rules.values()), F.coalesce(*error_cols))
