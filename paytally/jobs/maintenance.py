"""Merge into, restore and compact stored results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.functions.money import narrow_to_bigint, widen
from paytally.operators.results import SINK_KEY
from paytally.schemas import POST, TOTAL_FIELDS, UPSERT
from paytally.sinks.commits import CommitTable
from paytally.sinks.delivery import UpsertSink


def merge_results(sink: UpsertSink, results: DataFrame) -> DataFrame:
    """Upsert `results` into a non-empty sink, and return the merged table.

    Each key's `outcome` is inserted, updated, unchanged (rewritten with the same values) or untouched.
    """
    existing = sink.read().select(SINK_KEY, F.struct(*TOTAL_FIELDS).alias("before"))
    sink.deliver(results, attempts=1)
    upserted = sink.table.changes(sink.table.versions()[-1]).select(
        SINK_KEY, F.struct(*TOTAL_FIELDS).alias("written")
    )
    outcome = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("written").isNull(), "untouched")
        .when(F.col("written").eqNullSafe(F.col("before")), "unchanged")
        .otherwise("updated")
    )
    merged = existing.join(upserted, SINK_KEY, "full").withColumn(
        "row", F.coalesce("written", "before")
    )
    return merged.select(SINK_KEY, "row.*", outcome.alias("outcome"))


def rebuild_sink(write_log: DataFrame, output: str) -> DataFrame:
    """Restore a keyed sink at `output` from the upserts in a write log, and return it with each key's `last_seq`."""
    sink = UpsertSink(write_log.sparkSession, output)
    sink.store(
        write_log.filter(F.col("operation") == UPSERT).select(
            SINK_KEY, *TOTAL_FIELDS, "seq"
        )
    )
    return sink.read().withColumnRenamed("seq", "last_seq")


def compact_append_log(write_log: DataFrame, output: str) -> DataFrame:
    """Write the latest row for each key of an append-only sink to `<output>/compacted`, and return that table.

    `overstatement` is the amount by which a consumer that sums all of the key's `posted_rows` would overcount.
    """
    posts = write_log.filter(F.col("operation") == POST)
    per_key = posts.groupBy(SINK_KEY).agg(
        F.max_by(F.struct(*TOTAL_FIELDS), "seq").alias("last"),
        F.count("*").alias("posted_rows"),
        F.sum(widen(F.zeroifnull("total"))).alias("posted_sum"),
    )
    overstatement = narrow_to_bigint(F.col("posted_sum") - F.zeroifnull("last.total"))
    compacted = per_key.select(
        SINK_KEY, "last.*", "posted_rows", overstatement.alias("overstatement")
    )
    return CommitTable(write_log.sparkSession, f"{output}/compacted").write(compacted)
