"""Tests for sink behavior under retries, updates and write failures."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from paytally import accepted_totals
from paytally.schemas import TOTAL_SCHEMA, WINDOW_RESULT_SCHEMA
from paytally.sinks import ledger as ledger_module
from paytally.sinks.commits import CommitTable
from paytally.sinks.delivery import AppendSink, UpsertSink
from paytally.sinks.export import export_ordered
from paytally.sinks.keyed import KeyedTable
from paytally.sinks.ledger import Ledger, build_ledger_entries
from paytally.sources.tables import read_table
from tests.helpers import (
    window_bound,
    fail_on_call,
    make_df,
    with_seq,
    payment,
    make_payments_df,
    collect_rows,
)

DAY = 86_400


def make_results_df(spark, *totals, first_seq=1):
    """Build a DataFrame of successive totals for a single window."""
    return make_df(
        spark,
        with_seq(
            [("m-a", window_bound(0), window_bound(60), total) for total in totals],
            first_seq,
        ),
        WINDOW_RESULT_SCHEMA,
    )


def test_retried_upsert_is_idempotent_and_logs_each_attempt(spark, output):
    sink = UpsertSink(spark, output)
    log_df = sink.deliver(make_results_df(spark, 30).drop("seq"), attempts=2)

    assert collect_rows(sink.read()) == [
        ("m-a|2026-07-24T13:00:00+00:00", "m-a", window_bound(0), window_bound(60), 30)
    ]
    assert collect_rows(log_df, "attempt", "operation") == [
        (1, "UPSERT"),
        (2, "UPSERT"),
    ]


def test_retried_append_writes_one_row_per_attempt(spark, output):
    sink = AppendSink(spark, output)
    log_df = sink.deliver(make_results_df(spark, 30), attempts=3)

    assert collect_rows(sink.read(), "total") == [(30,)] * 3
    assert collect_rows(log_df, "attempt", "operation") == [
        (1, "POST"),
        (2, "POST"),
        (3, "POST"),
    ]


def test_last_write_wins_even_if_smaller_or_null(spark, output):
    sink = UpsertSink(spark, output)
    log_df = sink.deliver(make_results_df(spark, 60, 30))
    assert collect_rows(sink.read(), "total") == [(30,)]
    assert collect_rows(log_df, "seq", "attempt") == [(1, 1), (1, 2), (2, 1), (2, 2)]

    UpsertSink(spark, output).deliver(make_results_df(spark, None), attempts=1)
    assert collect_rows(sink.read(), "total") == [(None,)]


def test_duplicate_key_without_seq_raises(spark, output):
    sink = UpsertSink(spark, output)
    duplicates_df = make_results_df(spark, 30, 60)
    sink.send(
        make_results_df(spark, 10).withColumn("seq", F.lit(None).cast("bigint")),
        attempts=1,
    )

    for unordered_df in (
        duplicates_df.drop("seq"),
        duplicates_df.withColumn("seq", F.nullif("seq", F.lit(2))),
    ):
        with pytest.raises(Exception, match="repeated without a seq"):
            sink.send(unordered_df, attempts=1)

    assert collect_rows(sink.read(), "total") == [(10,)]


def test_upsert_sink_supports_alternating_writers(spark, output):
    first_sink = UpsertSink(spark, output)
    second_sink = UpsertSink(spark, output)
    for total, writer in enumerate([first_sink, second_sink, first_sink]):
        log_df = writer.send(make_results_df(spark, total), attempts=1)

        assert collect_rows(log_df, "total", "attempt") == [(total, 1)]
        assert collect_rows(second_sink.read(), "total") == [(total,)]


def test_sink_ordered_by_seq_ignores_stale_redelivery(spark, output):
    sink = UpsertSink(spark, output, order_by="seq")
    for seq in (1, 2, 1):
        sink.send(make_results_df(spark, seq * 10, first_seq=seq), attempts=1)

    assert collect_rows(sink.read(), "total") == [(20,)]


def test_rows_with_null_keys_are_rejected(spark, output):
    sink = UpsertSink(spark, output)
    log_df = sink.deliver(
        make_df(
            spark,
            [
                (None, window_bound(0), None, 1),
                ("m-a", None, None, 2),
                ("", "", None, 3),
            ],
            TOTAL_SCHEMA,
        )
    )

    assert collect_rows(sink.rejected.read(), "total") == [(1,), (2,)]
    assert collect_rows(log_df, "idempotency_key") == [("|",), ("|",)]


def test_rejected_rows_are_recorded_after_earlier_delivery_failure(
    spark, output, monkeypatch
):
    sink = UpsertSink(spark, output)
    fail_on_call(monkeypatch, sink.write_log, "write")
    with pytest.raises(OSError):
        sink.deliver(make_results_df(spark, 1))

    sink.deliver(make_df(spark, [(None, None, None, 2)], TOTAL_SCHEMA), attempts=1)

    assert collect_rows(sink.rejected.read(), "total") == [(2,)]


@pytest.mark.parametrize("sink_type", [UpsertSink, AppendSink])
def test_invalid_delivery_raises_before_writing(spark, output, sink_type):
    with pytest.raises(ValueError, match="merchant_id, window_start"):
        sink_type(spark, output).deliver(make_results_df(spark, 1).select("total"))
    with pytest.raises(ValueError, match="attempts"):
        sink_type(spark, output).deliver(make_results_df(spark, 1), attempts=0)

    assert not Path(output).exists()


def test_failed_attempt_is_logged_and_retry_succeeds(spark, output, monkeypatch):
    sink = UpsertSink(spark, output)
    fail_on_call(monkeypatch, sink, "store")

    assert collect_rows(sink.send(make_results_df(spark, 30)), "attempt") == [
        (1,),
        (2,),
    ]
    assert collect_rows(sink.read(), "total") == [(30,)]


def test_reads_ignore_uncommitted_writes(spark, output):
    CommitTable(spark, output).write(make_results_df(spark, 1), 0)
    pq.write_table(
        make_results_df(spark, 2).toArrow(),
        _new_folder(output, "_000000000001/interrupted") / "part-0.parquet",
    )

    table = CommitTable(spark, output)
    assert collect_rows(table.read_latest(), "total") == [(1,)]
    table.write_once(make_results_df(spark, 3), 1)
    table.write_once(make_results_df(spark, 4), 1)
    assert collect_rows(table.read(), "total") == [(1,), (3,)]


def test_discard_only_removes_commits_from_current_run(spark, output):
    CommitTable(spark, output).write(make_results_df(spark, 0))
    orphaned_folder = _new_folder(output, "_000000000001/interrupted")
    table = CommitTable(spark, output)
    for total in (1, 2, 3):
        table.write(make_results_df(spark, total))

    table.discard_own_commits(keep=1)

    assert collect_rows(table.read(), "total") == [(0,), (3,)]
    assert orphaned_folder.exists()


def test_compaction_preserves_rows_and_later_reads_skip_superseded_files(spark, output):
    sink = UpsertSink(spark, output)
    sink.send(
        make_results_df(spark, 1).withColumn("merchant_id", F.lit("m-b")), attempts=1
    )
    sink.send(make_results_df(spark, 2), attempts=1)
    superseded_files = set(sink.read().inputFiles())

    sink.table.compact()
    sink.send(make_results_df(spark, 3), attempts=1)

    assert collect_rows(sink.read(), "merchant_id", "total") == [("m-a", 3), ("m-b", 1)]
    assert superseded_files.isdisjoint(sink.read().inputFiles())


def test_commits_scanned_per_read_stay_bounded_across_upserts(spark, output):
    table = KeyedTable(spark, output, ["key"], merge_every=2)
    commits_per_read = []
    for i in range(17):
        table.upsert(make_df(spark, [(i % 11, i)], "key BIGINT, value BIGINT"))
        commits_per_read.append(
            len({Path(file).parent for file in table.read().inputFiles()})
        )

    assert max(commits_per_read) == 4
    assert collect_rows(KeyedTable(spark, output, ["key"]).read(), "value") == [
        (i,) for i in range(6, 17)
    ]


@pytest.mark.parametrize("recursive", [False, True])
def test_direct_parquet_read_of_versioned_table_fails_instead_of_returning_duplicates(
    spark, output, recursive
):
    for _ in range(2):
        CommitTable(spark, output).write(make_results_df(spark, 1))

    with pytest.raises(AnalysisException):
        spark.read.parquet(output, recursiveFileLookup=recursive)


def test_compaction_preserves_concurrent_upsert(spark, output, monkeypatch):
    writer = UpsertSink(spark, output)
    compactor = UpsertSink(spark, output)
    original_read = CommitTable.read
    writer.send(make_results_df(spark, 1), attempts=1)

    def read_with_concurrent_upsert(table, commits):
        monkeypatch.undo()
        writer.send(make_results_df(spark, 2), attempts=1)
        return original_read(table, commits)

    monkeypatch.setattr(CommitTable, "read", read_with_concurrent_upsert)
    compactor.table.compact()

    assert collect_rows(writer.read(), "total") == [(2,)]


def test_ledger_rewrite_overwrites_only_target_date_partition(spark, output):
    entries_df = build_ledger_entries(
        make_payments_df(spark, [payment("a", 1, 2, 10), payment("b", DAY, DAY, 20)])
    )
    ledger = Ledger(spark, output)
    second_day = date(2026, 7, 25)
    ledger.write(entries_df)
    original_rows = collect_rows(ledger.read())
    first_day_files = set(Path(output, "event_date=2026-07-24").rglob("*"))

    ledger.rewrite_date(entries_df, second_day)
    assert collect_rows(ledger.read()) == original_rows == collect_rows(entries_df)
    ledger.rewrite_date(
        entries_df.withColumn("amount", F.col("amount") + 1), second_day
    )
    assert collect_rows(ledger.read(), "amount") == [(10,), (21,)]
    ledger.rewrite_date(entries_df.limit(0), second_day)
    assert collect_rows(ledger.read(), "amount") == [(10,)]
    assert set(Path(output, "event_date=2026-07-24").rglob("*")) == first_day_files


def test_interrupted_rewrite_creates_no_duplicates_and_is_recovered_by_next_rewrite(
    spark, output, monkeypatch
):
    entries_df = build_ledger_entries(
        make_payments_df(spark, [payment("a", 1, 2, 10), payment("b", DAY, DAY, 20)])
    )
    ledger = Ledger(spark, output)
    ledger.write(entries_df)
    fail_on_call(monkeypatch, ledger_module, "move_folder", number=2)
    with pytest.raises(OSError):
        ledger.rewrite_date(
            entries_df.withColumn("amount", F.col("amount") + 1), date(2026, 7, 25)
        )

    assert collect_rows(ledger.read(), "amount") == [(10,), (21,)]
    assert collect_rows(spark.read.parquet(output), "amount") == [(10,)]
    ledger.rewrite_date(entries_df, date(2026, 7, 24))
    for recursive in (False, True):
        assert collect_rows(
            spark.read.parquet(output, recursiveFileLookup=recursive), "amount"
        ) == [(10,), (21,)]


def test_exported_files_are_globally_sorted(spark, odd_dir, output):
    exported_df = export_ordered(
        accepted_totals(read_table(spark, odd_dir, "payments")), output, files=5
    )

    files = sorted(Path(output).rglob("*.parquet"))
    rows_in_file_order = [
        tuple(row.values()) for file in files for row in pq.read_table(file).to_pylist()
    ]
    assert len(files) == 5
    assert rows_in_file_order == sorted(rows_in_file_order)
    assert collect_rows(exported_df) == with_seq(rows_in_file_order)


def _new_folder(root: str, name: str) -> Path:
    folder = Path(root, name)
    folder.mkdir(parents=True)
    return folder
