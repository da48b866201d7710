"""Tests for the JSON Lines reader and the batch jobs that use it."""

import os

import pytest

from paytally.jobs.ingest import ingest_valid_files, ingest_lines
from paytally.jobs.summary import summarize_files
from paytally.operators.validation import InvalidInputError
from paytally.plans import files
from paytally.schemas import FILE_LINE_SCHEMA
from paytally.session import session_settings
from paytally.sinks.commits import CommitTable
from paytally.sources.jsonl import (
    parse_lines,
    parse_and_materialize,
    read_payment_files,
    restore_files,
    stream_lines,
)
from paytally.sources.landing import Landing
from paytally.sources.tables import read_table
from tests.helpers import (
    SAMPLE_PAYMENTS,
    make_df,
    json_line,
    with_seq,
    payment,
    collect_rows,
    write_lines,
)

# Synthetic, deliberately malformed lines.
BROKEN_LINES = [
    "connection reset",
    "null",
    '"text"',
    '[{"amount": 1}]',
    '{"amount": 1}{"amount": 2}',
    '{"amount": 1}, {"amount": 2}',
    '{"amount": 1}]}',
    '{"amount": 1},{"end_of_text":"yes"}]} junk',
    '],"items":[{"amount": 1}',
    '{"amount": 1} and more',
    '{"amount": 1,}',
    '{"event_id": "cut',
    "{'amount': 1}",
    "{amount: 1}",
    '{"amount": 01}',
    '{"extra": NaN}',
    '{"extra": "\\q"}',
    '{"status": "raw\ttab"}',
    '{"event_id": 7}',
    '{"event_id": -1.5e300}',
    '{"event_time": 1e999}',
    '{"status": true}',
    '{"merchant_id": {"id": "m"}}',
    '{"merchant_id": {"id": 1, "id": 2}}',
    '{"arrival_time": ["Z"]}',
    '{"amount": true}',
    '{"amount": [1]}',
    '{"amount": ""}',
    '{"amount": "1.5"}',
    '{"amount": "+1"}',
    '{"amount": " 1"}',
    '{"amount": "1\\n"}',
    '{"amount": 9223372036854775808}',
    '{"amount": "9223372036854775808"}',
    '{"amount": 9.223372036854775808e18}',
    "\N{NO-BREAK SPACE}",
]
AMOUNTS = {
    "null": None,
    "-9223372036854775808": -(2**63),
    "9007199254740993.9": 2**53 + 1,
    "-1.9": -1,
    "1.25e2": 125,
    "9e-30": 0,
    '"-007"': -7,
}


def make_lines_df(spark, lines, file_name="f"):
    return make_df(
        spark,
        [(file_name, line_no, text) for line_no, text in enumerate(lines, 1)],
        FILE_LINE_SCHEMA,
    )


def test_malformed_lines_are_classified_as_broken(spark):
    kind_by_line = dict(
        collect_rows(
            parse_lines(make_lines_df(spark, BROKEN_LINES)), "line_text", "kind"
        )
    )

    assert kind_by_line == dict.fromkeys(BROKEN_LINES, "broken")


def test_amounts_are_truncated_toward_zero(spark):
    parsed = parse_lines(
        make_lines_df(spark, [f'{{"amount": {text}}}' for text in AMOUNTS])
    ).filter("kind != 'broken'")

    assert collect_rows(parsed, "line_no", "amount") == list(
        enumerate(AMOUNTS.values(), 1)
    )


def test_field_names_are_case_sensitive_and_strings_are_only_unescaped(spark):
    line = ' { "Status": "x", "more": {"status": 1}, "event_id" : "7", "merchant_id": " \\u00f1\\ud83e\\uddfa\\""}\t'

    assert collect_rows(
        parse_lines(make_lines_df(spark, [line])),
        "event_id",
        "merchant_id",
        "status",
        "problem",
    ) == [("7", ' ñ\U0001f9fa"', None, "bad_event_time")]


def test_archived_lines_round_trip_through_files(spark, odd_dir, output):
    lines = read_table(spark, odd_dir, "payment_lines")
    restore_files(lines, output)

    expected_df = parse_and_materialize(lines)
    assert collect_rows(
        read_payment_files(spark, output), *expected_df.columns
    ) == collect_rows(expected_df)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    file_lines = ["" if i % 7 == 0 else f"line {i}" for i in range(500)]
    paths = [
        tmp_path / "B.jsonl",
        tmp_path / "later" / "B.jsonl",
        tmp_path / "a +1.jsonl",
    ]
    for path in paths:
        write_lines(path, file_lines)

    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines_df = read_payment_files(spark, str(tmp_path))

    expected = [
        (path.name, line_no, text or None)
        for path in paths
        for line_no, text in enumerate(file_lines, 1)
    ]
    assert collect_rows(
        lines_df, "seq", "file_name", "line_no", "line_text"
    ) == with_seq(expected)


@pytest.mark.parametrize("name", ["_007", "later/.007", "_batch/007"])
def test_rejects_and_reports_hidden_paths_spark_would_skip(spark, tmp_path, name):
    for allowed_name in ("a.jsonl", "_SUCCESS", ".b.jsonl.crc", ".c.jsonl.tmp"):
        write_lines(tmp_path / allowed_name, ["{}"])
    stream_lines(spark, str(tmp_path))
    write_lines(tmp_path / name, ["{}"])

    for reader in (read_payment_files, stream_lines):
        with pytest.raises(InvalidInputError, match=name.removesuffix("/007")):
            reader(spark, str(tmp_path))


def test_stream_fails_to_start_when_file_exceeds_max_age(spark, tmp_path):
    write_lines(tmp_path / "old.jsonl", ["{}"])
    stream_lines(spark, str(tmp_path), Landing(max_age_days=7))
    os.utime(tmp_path / "old.jsonl", (1_000_000_000, 1_000_000_000))

    with pytest.raises(InvalidInputError, match="old.jsonl"):
        stream_lines(spark, str(tmp_path), Landing(max_age_days=7))


def test_all_file_queries_reject_json_injection_and_byte_order_marks(spark, tmp_path):
    bom_line, suffix_line, prefix_line, valid_line = (
        json_line(payment(f"e{amount}", 1, 2, amount)) for amount in (1, 2, 4, 8)
    )
    # Synthetic, deliberately malformed lines.
    malformed = [
        f"\N{BYTE ORDER MARK}{bom_line}",
        suffix_line + ',{"end_of_text":"x"}]} junk',
        f'],"items":[{prefix_line}',
    ]
    make_lines_df(spark, [*malformed, valid_line]).write.parquet(
        f"{tmp_path}/payment_lines.parquet"
    )

    assert collect_rows(files.jsonl_faults(spark, tmp_path), "line_no") == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_rows(
        files.jsonl_file_gate(spark, tmp_path), "broken_lines", "valid_records"
    ) == [(3, 1)]
    assert collect_rows(files.jsonl_ingest(spark, tmp_path), "amount") == [(8,)]
    assert collect_rows(files.stream_jsonl_ingest(spark, tmp_path), "amount") == [(8,)]
    assert collect_rows(files.payment_summary_job(spark, tmp_path), "total") == [(8,)]


def test_ingest_quarantines_malformed_lines_with_file_and_line_number(spark, output):
    raw_df = ingest_lines(
        parse_and_materialize(make_lines_df(spark, ["{}", "", "{cut"])), output
    )

    assert collect_rows(raw_df, "line_no") == [(1,)]
    assert collect_rows(CommitTable(spark, f"{output}/quarantine").read_latest()) == [
        ("f", 3, "{cut", "broken_line")
    ]


def test_ingest_valid_files_loads_no_rows_from_rejected_file(spark, output):
    valid = json_line(payment("e", 1, 2, 10))
    lines = parse_and_materialize(
        make_lines_df(spark, [valid, valid], "sound").union(
            make_lines_df(spark, [valid, "{}"], "faulty")
        )
    )

    assert collect_rows(
        ingest_valid_files(lines, output), "file_name", "first_bad_line"
    ) == [("faulty", 2), ("sound", None)]
    assert collect_rows(
        CommitTable(spark, f"{output}/raw").read_latest(), "file_name"
    ) == [("sound",), ("sound",)]


@pytest.fixture
def source(tmp_path) -> str:
    write_lines(
        tmp_path / "source" / "1.jsonl",
        [*map(json_line, SAMPLE_PAYMENTS[:4]), "", "{cut"],
    )
    write_lines(
        tmp_path / "source" / "2.jsonl", ["{}", *map(json_line, SAMPLE_PAYMENTS[4:])]
    )
    return str(tmp_path / "source")


def test_summary_accounts_for_every_line_and_is_idempotent(spark, source, output):
    summary = summarize_files(spark, source, output)
    summarize_files(spark, source, output)

    assert [row.total for row in summary.totals.collect()] == [
        170_000,
        200_000,
        80_000,
        90_000,
    ]
    assert collect_rows(summary.audit.groupBy("reason").count()) == [
        ("accepted", 5),
        ("duplicate", 1),
        ("not_confirmed", 2),
        ("too_late", 1),
    ]
    assert collect_rows(summary.quarantine) == [
        ("1.jsonl", 6, "{cut", "broken_line"),
        ("2.jsonl", 1, "{}", "no_event_id"),
    ]
    for name, table in summary._asdict().items():
        assert collect_rows(
            CommitTable(spark, f"{output}/{name}").read_latest()
        ) == collect_rows(table)


def test_strict_summary_fails_on_first_invalid_line_and_writes_nothing(
    spark, source, tmp_path
):
    with pytest.raises(InvalidInputError, match="broken_line.*1.jsonl.*line_no=6"):
        summarize_files(spark, source, str(tmp_path / "output"), strict=True)

    assert not (tmp_path / "output").exists()
