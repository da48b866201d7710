"""Test data builders and assertion helpers. All payments in the tests are synthetic.

`SAMPLE_PAYMENTS` holds the nine payments from the worked example at the top of FIXTURES.md.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paytally.plans.expected import with_shared_ctes
from paytally.schemas import PAYMENT_FIELDS, RAW_PAYMENT_SCHEMA
from paytally.sources.tables import TABLE_SCHEMAS

BASE_TIME = datetime(2026, 7, 24, 13, 0, tzinfo=UTC)

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def instant_at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `BASE_TIME`."""
    return BASE_TIME + timedelta(seconds=seconds)


def timestamp_text(seconds: float) -> str:
    """Format `instant_at(seconds)` as producers do: ISO 8601 with a `Z` suffix."""
    return instant_at(seconds).isoformat().replace("+00:00", "Z")


def window_bound(seconds: int) -> str:
    """Format `instant_at(seconds)` as a published window bound."""
    return instant_at(seconds).isoformat()


def payment(
    event_id, event_time, arrived, amount, status="CONFIRMED", merchant="m-a"
) -> tuple:
    """Build a raw payment without its `seq`. Times are in seconds after `BASE_TIME`."""
    return (
        event_id,
        merchant,
        timestamp_text(event_time),
        timestamp_text(arrived),
        amount,
        status,
    )


# The worked example: one out-of-order payment, one duplicate, one too late and two unconfirmed.
SAMPLE_PAYMENTS = [
    payment("p-001", 5, 6, 120_000, merchant="m-azul"),
    payment("p-002", 18, 20, 80_000, merchant="m-verde"),
    payment("p-003", 72, 74, 55_000, "PENDING", merchant="m-azul"),
    payment("p-004", 42, 95, 50_000, merchant="m-azul"),
    payment("p-002", 18, 101, 80_000, merchant="m-verde"),
    payment("p-005", 104, 106, 90_000, merchant="m-verde"),
    payment("p-006", 122, 123, 200_000, merchant="m-azul"),
    payment("p-007", 51, 220, 30_000, merchant="m-verde"),
    payment("p-008", 147, 150, 75_000, "REJECTED", merchant="m-azul"),
]


def feed_row(
    event_id,
    event_time,
    watermark,
    amount,
    status="CONFIRMED",
    merchant="m-a",
    arrived=None,
) -> tuple:
    """Build a feed row without its `seq`. The arrival time defaults to five seconds after the watermark."""
    arrival_time = instant_at(watermark + 5 if arrived is None else arrived)
    return (
        event_id,
        merchant,
        instant_at(event_time),
        arrival_time,
        amount,
        status,
        instant_at(watermark),
    )


def watermark_row(watermark, arrived=None) -> tuple:
    """Build an invalid feed row that only advances the watermark."""
    return feed_row(None, watermark, watermark, None, arrived=arrived)


def with_seq(rows: Iterable[tuple], start: int = 1) -> list[tuple]:
    """Prepend a sequence number to each row."""
    return [(seq, *row) for seq, row in enumerate(rows, start)]


def arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema))


def make_payments_df(spark: SparkSession, payments: Iterable[tuple]) -> DataFrame:
    return make_df(spark, with_seq(payments), RAW_PAYMENT_SCHEMA)


def json_line(raw_payment: tuple) -> str:
    return json.dumps(dict(zip(PAYMENT_FIELDS, raw_payment)))


def write_lines(path: Path, lines: Sequence[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def fail_on_call(
    monkeypatch, target, method: str, number: int = 1, *, after: bool = False
) -> None:
    """Patch a method to raise `OSError` on its `number`th call. If `after` is set, the original method runs first."""
    original = getattr(target, method)
    call_counter = count(1)

    def failing_wrapper(*args, **kwargs):
        if next(call_counter) != number:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise OSError("made-up storage failure")

    monkeypatch.setattr(target, method, failing_wrapper)


def prefetch_results(request, run_case: Callable) -> Iterator[Callable]:
    """Submit `run_case` for the parameters of every test that uses the calling fixture, and yield a result lookup.

    On tables this small a single Spark job leaves most cores idle, so several run concurrently.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {frozenset(case.items()): pool.submit(run_case, **case) for case in cases}
    yield lambda **case: futures[frozenset(case.items())].result()
    pool.shutdown(cancel_futures=True)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples with timestamps in UTC."""
    rows = (df.select(*columns) if columns else df).toArrow().to_pylist()
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(value is not None, value) for value in row],
    )


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a complete DuckDB statement over the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Return the rows of a DuckDB query that may reference the shared CTEs."""
    return [
        tuple(row.values())
        for row in run_sql(data_dir, with_shared_ctes(query)).to_pylist()
    ]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names and equal rows, ignoring row order. Floats are compared to 12 significant digits."""
    assert actual.column_names == expected.column_names
    actual_counts = _row_counts(actual)
    expected_counts = _row_counts(expected)
    assert (
        list(actual_counts - expected_counts)[:5],
        list(expected_counts - actual_counts)[:5],
    ) == ([], [])


def _row_counts(table: pa.Table) -> Counter:
    def normalize_column(column: pa.ChunkedArray) -> list:
        if pa.types.is_timestamp(column.type):
            return column.cast(pa.int64()).to_pylist()
        if pa.types.is_floating(column.type):
            return [value and float(f"{value:.12g}") for value in column.to_pylist()]
        return column.to_pylist()

    return Counter(zip(*map(normalize_column, table.columns)))
