"""End-to-end tests for the CLI, from argument parsing to output tables."""

import pytest

from paytally.cli import main
from paytally.schemas import FEED_PAYMENT_SCHEMA
from paytally.sinks.commits import CommitTable
from paytally.sinks.delivery import UpsertSink
from tests.helpers import (
    SAMPLE_PAYMENTS,
    feed_row,
    make_df,
    json_line,
    with_seq,
    payment,
    make_payments_df,
    collect_rows,
    write_lines,
)


@pytest.fixture
def log_dir(spark, tmp_path) -> str:
    make_payments_df(spark, SAMPLE_PAYMENTS).write.parquet(str(tmp_path / "log"))
    return str(tmp_path / "log")


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("summarize in out --window-seconds 0", "window_seconds must be positive"),
        (
            "stream-panes in out --lateness-seconds -1",
            "lateness_seconds must not be negative",
        ),
        ("publish in out --attempts 0", "attempts must be positive"),
        ("stream-ingest in out --max-files 0", "max_files must be positive"),
        ("stream-totals in in/out", "must lie outside the source"),
        ("query no_such_query data", "invalid choice"),
    ],
)
def test_rejects_invalid_arguments(arguments, complaint, capsys):
    with pytest.raises(SystemExit):
        main(arguments.split())

    assert complaint in capsys.readouterr().err


def test_session_defaults_apply_only_to_unset_configs(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/St_Johns"
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass").endswith(
        "RocksDBStateStoreProvider"
    )


def test_summarize_forwards_cli_options(spark, tmp_path, output, capsys):
    source = tmp_path / "payments.jsonl"
    write_lines(source, [*map(json_line, SAMPLE_PAYMENTS), "{cut"])

    assert main(["summarize", str(source), output, "--strict"]) == 1
    assert "line_no=10" in capsys.readouterr().err
    assert (
        main(
            ["summarize", str(source), output, "--window-seconds", "3600", "--no-dedup"]
        )
        == 0
    )
    assert collect_rows(
        CommitTable(spark, f"{output}/totals").read_latest(), "total"
    ) == [(280_000,), (370_000,)]


@pytest.mark.parametrize("command", ["publish --attempts 1", "stream-totals --drain"])
def test_batch_and_streaming_write_same_totals(spark, log_dir, output, command, capsys):
    assert main([*command.split(), log_dir, output, "--lateness-seconds", "180"]) == 0

    printed_path = capsys.readouterr().out.split()[-1]
    for totals in (UpsertSink(spark, output).read(), spark.read.parquet(printed_path)):
        assert collect_rows(totals, "total") == [
            (90_000,),
            (110_000,),
            (170_000,),
            (200_000,),
        ]


@pytest.mark.parametrize("command", ["publish", "correct", "load", "ledger"])
def test_rejects_log_with_missing_or_null_seq(spark, tmp_path, output, command, capsys):
    log_df = make_payments_df(spark, SAMPLE_PAYMENTS)
    for name, invalid_df in {
        "absent": log_df.drop("seq"),
        "null": log_df.replace(5, None, "seq"),
    }.items():
        invalid_df.write.parquet(str(tmp_path / name))

        assert main([command, str(tmp_path / name), output]) == 1
        assert "seq" in capsys.readouterr().err
    assert not (tmp_path / "output").exists()


def test_stream_totals_from_jsonl_resumes_after_restart(spark, tmp_path, output):
    # These duplicates have the same arrival time, so line order breaks the tie and the second is dropped.
    tied_payments = [payment("tied", 1, 2, 7, "PENDING"), payment("tied", 1, 2, 7)]
    lines = [*map(json_line, tied_payments + SAMPLE_PAYMENTS), "", "{cut"]
    for name, file_lines in (("1.jsonl", lines[:6]), ("2.jsonl", lines[6:])):
        write_lines(tmp_path / "landing" / name, file_lines)
        assert (
            main(
                [
                    "stream-totals",
                    str(tmp_path / "landing"),
                    output,
                    "--format",
                    "jsonl",
                    "--drain",
                ]
            )
            == 0
        )

    assert collect_rows(UpsertSink(spark, output).read(), "total") == [
        (80_000,),
        (90_000,),
        (170_000,),
        (200_000,),
    ]
    quarantine, dead_letters = (
        CommitTable(spark, f"{output}/{name}")
        for name in ("quarantine", "dead_letters")
    )
    assert collect_rows(quarantine.read(), "seq.*", "line_text", "problem") == [
        ("2.jsonl", 7, "{cut", "broken_line")
    ]
    assert collect_rows(dead_letters.read(), "event_id", "reason") == [
        ("p-007", "too_late")
    ]


def test_load_is_idempotent(log_dir, output, capsys):
    for changed_count in (4, 0):
        assert main(["load", log_dir, output]) == 0
        assert f"changed totals: {changed_count} rows" in capsys.readouterr().out


def test_ledger_date_can_be_overwritten_with_different_allowed_lateness(
    log_dir, output, capsys
):
    assert main(["ledger", log_dir, output]) == 0
    assert (
        main(
            [
                "ledger",
                log_dir,
                output,
                "--date",
                "2026-07-24",
                "--lateness-seconds",
                "180",
            ]
        )
        == 0
    )

    assert capsys.readouterr().out.splitlines() == [
        f"ledger: {row_count} rows in {output}" for row_count in (5, 6)
    ]


def test_finish_flag_closes_open_windows(spark, tmp_path, output):
    make_df(
        spark, with_seq([feed_row("a", 5, 0, 10)]), FEED_PAYMENT_SCHEMA
    ).write.parquet(str(tmp_path / "feed"))

    assert main(["stream-panes", str(tmp_path / "feed"), output, "--finish"]) == 0
    assert collect_rows(UpsertSink(spark, output).read(), "total", "timing") == [
        (10, "ON_TIME")
    ]


def test_query_writes_result_to_new_directory(spark, odd_dir, output):
    assert main(["query", "lateness_sweep", odd_dir, "--output", output]) == 0

    assert spark.read.parquet(output).count() == 8
