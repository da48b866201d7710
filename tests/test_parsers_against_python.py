"""Fuzz the Spark parsers against Python's standard library using thousands of randomly mutated synthetic inputs."""

import json
import random
import re
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from paytally.functions.times import is_utc_timestamp, parse_utc_timestamp
from paytally.schemas import PAYMENT_FIELDS
from paytally.sources.jsonl import parse_lines
from tests.helpers import make_df, collect_rows

TIMES = [
    "2024-02-29T23:59:59Z",
    "1900-02-28 00:00Z",
    "0001-10-30T10:20:30,5Z",
    "2025-12-31T19:09:00.123456789Z",
]
LINES = [
    '{"event_id":"17","amount":-12.5e1,"status":null}',
    '{"merchant_id": "a\\"\\u00f1", "amount": "10"}',
    '{"x":[1,{"y":true}],"event_time":"true"}',
    '{"amount":9223372036854775807}',
    '{"status":"[1]","amount":0.5}',
]


def mutate_strings(
    originals: list[str], alphabet: str, count: int = 20_000
) -> list[str]:
    """Return distinct variants of `originals`, each with up to three characters inserted, deleted or replaced."""
    rng, variants = random.Random(0), set()
    for _ in range(count):
        text = rng.choice(originals)
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", rng.choice(alphabet)])
                + text[index + rng.randrange(2) :]
            )
        variants.add(text)
    return sorted(variants)


def reference_parse_time(text: str) -> datetime | None:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d[T ](?!24)\d\d:\d\d(:\d\d([.,]\d+)?)?Z", text, re.ASCII
    ):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def reference_parse_record(line: str) -> tuple | None:
    try:
        document = json.loads(line, parse_float=Decimal)
    except (ValueError, ArithmeticError):
        return None
    if not isinstance(document, dict):
        return None
    record = {name: document.get(name) for name in PAYMENT_FIELDS}
    if not all(
        isinstance(value, str | None)
        for name, value in record.items()
        if name != "amount"
    ):
        return None
    amount = record["amount"]
    if amount is not None:
        is_number = type(amount) in (int, Decimal) or (
            isinstance(amount, str) and re.fullmatch("-?[0-9]+", amount)
        )
        if not is_number or not -(2**63) - 1 < Decimal(amount) < 2**63:
            return None
        record["amount"] = int(amount)
    return tuple(record.values())


def test_timestamp_parser_matches_reference(spark):
    texts = mutate_strings(TIMES, "0123456789" * 3 + "-:.,TZz +\n\t٣")
    text_col = F.col("text")
    parsed = (
        make_df(spark, zip(texts), "text STRING")
        .filter(is_utc_timestamp(text_col))
        .select(text_col, parse_utc_timestamp(text_col))
    )

    assert dict(collect_rows(parsed)) == {
        text: timestamp for text in texts if (timestamp := reference_parse_time(text))
    }


def test_jsonl_parser_matches_reference(spark):
    lines = mutate_strings(LINES, '{}[]""\',:\\/ \t\x0c\x00-+.e0179')
    records = parse_lines(make_df(spark, zip(lines), "line_text STRING")).filter(
        "kind != 'broken'"
    )

    actual = {
        row[0]: row[1:] for row in collect_rows(records, "line_text", *PAYMENT_FIELDS)
    }
    assert actual == {
        line: record for line in lines if (record := reference_parse_record(line))
    }
