"""Synthetic edge-case tables in which nearly every row has a boundary value, a hot key or deliberately corrupt data."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from paytally.schemas import PAYMENT_FIELDS
from paytally.sources.tables import TABLE_SCHEMAS
from tests.helpers import arrow_table

START = datetime(2025, 3, 7, 23, 30, tzinfo=UTC)
OUTLIER_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 50, 30, tzinfo=UTC),
    datetime(1582, 10, 10, 0, 0, 1, tzinfo=UTC),
]
MERCHANTS = ["hot"] * 6 + ["Hot", "hot ", "a|b", 'q"uote', "ñandú", "～", "\U0001f9fa"]
STATUSES = (
    ["CONFIRMED"] * 12
    + ["PENDING"] * 3
    + ["REJECTED", "confirmed", "CONFIRMED ", "", None]
)
MALFORMED_TIMES = [
    "",
    "2025-02-30T00:00:00Z",
    "2025-03-07T23:59:60Z",
    "2025-03-07T23:40:00",
    "2025-03-07T23:40:00Z\n",
]
SECONDS_IN_WINDOW = [0, 0.000001, 7, 10, 29.5, 59, 59.999999]
SECONDS_PAST_END = [
    -70,
    -50,
    -30,
    -10.5,
    -1e-6,
    0,
    1e-6,
    10,
    30,
    60,
    119.999999,
    120,
    120.000001,
    180,
    900,
    4_000,
]
FILE_NAMES = ["a.jsonl"] * 3 + ["B.jsonl", "_007", "x y+z%20=#[1]:{ñ,店}*.jsonl"]
BROKEN_LINES = [
    "",
    " \t",
    "null",
    "[]",
    "{}{}",
    "{}]",
    "{'amount': 1}",
    '{"amount": "1.5"}',
    '{"event_id": 7}',
    '{"a',
]


def write_edge_case_tables(output_dir: Path, rows: int = 1_500, seed: int = 0) -> None:
    """Write each table to `output_dir` as Parquet, with its rows in random order."""
    rng = random.Random(seed)
    backfill = _generate_payments(rng, rows // 3)
    tables = {
        "payments": _generate_payments(rng, rows),
        "payment_backfill": backfill + backfill[::4],
        "payment_lines": _generate_lines(rng, rows),
        "payment_feed": _generate_feed(rng, rows),
        "window_results": [(3 * seq, *_random_result(rng)) for seq in range(rows)],
        "stored_totals": list(
            {
                row[0]: row
                for row in (_random_keyed_result(rng) for _ in range(rows // 5))
            }.values()
        ),
        "write_log": [
            (
                3 * seq,
                *_random_keyed_result(rng),
                rng.choice([1, 1, 2, 3]),
                rng.choice(["UPSERT", "POST"]),
            )
            for seq in range(rows)
        ],
    }
    for name, table in tables.items():
        rng.shuffle(table)
        pq.write_table(
            arrow_table(table, TABLE_SCHEMAS[name]), output_dir / f"{name}.parquet"
        )


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.02 else value


def _random_amount(rng: random.Random) -> int | None:
    return _maybe_null(
        rng,
        (
            rng.choice([0, -40, 100, 2**54 + 1])
            if rng.random() < 0.1
            else rng.randrange(1, 200)
        ),
    )


def _random_time_text(rng: random.Random, timestamp: datetime) -> str | None:
    text = timestamp.isoformat().replace("+00:00", "Z")
    format_variants = [
        text,
        text.replace("T", " "),
        text.replace(".", ","),
        text.replace(":00Z", "Z"),
    ]
    return _maybe_null(
        rng, rng.choice(MALFORMED_TIMES if rng.random() < 0.02 else format_variants)
    )


def _generate_payments(rng: random.Random, rows: int) -> list[tuple]:
    """Generate skewed payments: a third share one event ID, and a fifth of the rest share one merchant and window."""
    payments = []
    for seq in range(rows):
        merchant = rng.choice(MERCHANTS)
        event_id = f"e{rng.randrange(rows // 2)}"
        minute = rng.randrange(100)
        if rng.random() < 1 / 3:
            merchant, event_id = "hot", ""
        elif rng.random() < 1 / 5:
            merchant, minute = "hot", 29
        window_start = START + timedelta(minutes=minute)
        event_time = window_start + timedelta(seconds=rng.choice(SECONDS_IN_WINDOW))
        arrival_time = window_start + timedelta(
            seconds=60 + rng.choice(SECONDS_PAST_END)
        )
        if rng.random() < 0.02:
            event_time = rng.choice(OUTLIER_TIMESTAMPS)
            arrival_time = rng.choice([arrival_time, OUTLIER_TIMESTAMPS[1]])
        timestamps = _random_time_text(rng, event_time), _random_time_text(
            rng, arrival_time
        )
        ids = _maybe_null(rng, event_id), _maybe_null(rng, merchant)
        payments.append(
            (
                7 * seq - 100,
                *ids,
                *timestamps,
                _random_amount(rng),
                rng.choice(STATUSES),
            )
        )
    return payments


def _generate_lines(rng: random.Random, rows: int) -> list[tuple]:
    files: dict[str, list[str]] = {}
    for _, *values in _generate_payments(rng, rows):
        record = dict(zip(PAYMENT_FIELDS, values)) | {
            "Status": 1,
            "terminal": {"amount": [True]},
        }
        if record["amount"] is not None and abs(record["amount"]) < 1_000:
            record["amount"] = rng.choice(
                [record["amount"], str(record["amount"]), record["amount"] + 0.75]
            )
        line = json.dumps(
            dict(rng.sample(list(record.items()), len(record))),
            ensure_ascii=rng.random() < 0.5,
        )
        files.setdefault(rng.choice(FILE_NAMES), []).append(
            rng.choice(BROKEN_LINES) if rng.random() < 0.1 else line
        )
    if rows:
        files["blank.jsonl"] = ["", " "]
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def _generate_feed(rng: random.Random, rows: int) -> list[tuple]:
    """Generate a feed with frequent arrival-time ties and a watermark that stalls, jumps and hits exact window ends."""
    feed = []
    arrival_time = START
    watermark = START - timedelta(seconds=10)
    for seq in range(rows):
        arrival_time += timedelta(
            seconds=rng.choice(
                [0, 0, 0, 0.5, 1, 2.5, 5] if rng.random() < 0.995 else [400]
            )
        )
        if seq % 300 < 220:
            lagged_time = arrival_time - timedelta(
                seconds=rng.choice([0, 5, 5.000001, 20])
            )
            watermark = max(
                watermark,
                rng.choice([lagged_time, lagged_time.replace(second=0, microsecond=0)]),
            )
        event_time = arrival_time - timedelta(
            seconds=rng.choice([-200, 0, 1, 1, 2, 3, 10, 45, 70, 130, 170, 400])
        )
        if rng.random() < 0.01:
            event_time = rng.choice(OUTLIER_TIMESTAMPS)
        ids = _maybe_null(rng, f"e{rng.randrange(12)}"), _maybe_null(
            rng, rng.choice(MERCHANTS)
        )
        timestamps = _maybe_null(rng, event_time), arrival_time
        feed.append(
            (
                5 * seq - 50,
                *ids,
                *timestamps,
                _random_amount(rng),
                rng.choice(STATUSES),
                watermark,
            )
        )
    return feed


def _random_result(rng: random.Random) -> tuple:
    merchant, minute = (
        ("hot", 0)
        if rng.random() < 1 / 3
        else (rng.choice(MERCHANTS), rng.randrange(60))
    )
    start = (START + timedelta(minutes=minute)).isoformat()
    end = (START + timedelta(minutes=minute + rng.choice([1] * 9 + [5]))).isoformat()
    start_text = start.replace("+00:00", "Z") if rng.random() < 0.05 else start
    return (
        _maybe_null(rng, merchant),
        _maybe_null(rng, start_text),
        _maybe_null(rng, end),
        rng.choice([None, -5, 0, 10, 2**40]),
    )


def _random_keyed_result(rng: random.Random) -> tuple:
    merchant, start, end, total = _random_result(rng)
    return f"{merchant}|{start}", merchant, start, end, total
