"""Maintain totals incrementally from successive loads, such as daily files or a standby collector's backfill."""

from dataclasses import asdict
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paytally.functions.money import exact_add, exact_sum
from paytally.functions.times import DAY, floor_to, utc_date
from paytally.operators.audit import first_copies_with_accepted_amount
from paytally.operators.totals import format_results
from paytally.operators.validation import valid_payments
from paytally.policy import DEFAULT_POLICY, WindowPolicy
from paytally.schemas import PAYMENT_KEY, WINDOW_KEY
from paytally.sinks.commits import Commit, CommitTable
from paytally.sinks.keyed import KeyedTable
from paytally.storage import (
    Materializer,
    find_paths,
    pin_settings,
    create_scratch_folder,
    temporary_tables,
)

# Each hash is 8 bytes, so this caps a broadcast at about 32 MB of keys.
MAX_BROADCAST_HASHES = 4_000_000
_MAX_DAY_RANGES = 32
# Daily loads are numbered by days since the earliest valid date, so load numbers are never negative.
_MIN_DATE = "0001-01-01"


class IncrementalTotals:
    """Incrementally maintained totals, plus the ids first seen in each load for deduplication across loads.

    A load is applied in two commits: first its new ids with their accepted amounts, then the affected totals.
    Events from earlier loads are never reread, and their ids are scanned but not shuffled. If a run is
    interrupted between the two commits, the next run completes it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, policy: WindowPolicy = DEFAULT_POLICY
    ) -> None:
        pin_settings(spark, folder, **asdict(policy))
        self.policy = policy
        self.seen = CommitTable(spark, f"{folder}/seen_ids")
        self.totals = KeyedTable(spark, f"{folder}/totals", WINDOW_KEY)

    def apply(self, payments: DataFrame, load_no: int | None = None) -> int:
        """Apply a load and return its load number, which defaults to the next in sequence.

        This is idempotent: a replay with the same number is skipped, and a replay with a new number has all its ids
        dropped as duplicates.
        """
        loads = self.seen.commits()
        latest_load_no = loads[-1].number if loads else -1
        load_no = latest_load_no + 1 if load_no is None else load_no
        days_by_load: dict[int, list[int]] = {}
        if load_no > latest_load_no:
            days_by_load[load_no] = self._claim_ids(payments, load_no, earlier=loads)
        elif all(load.number != load_no for load in loads):
            raise ValueError(
                f"load {load_no} cannot be applied after load {latest_load_no}"
            )
        applied_versions = set(self.totals.versions())
        for load in self.seen.commits():
            if load.number not in applied_versions:
                self._settle(load, days_by_load.get(load.number))
        return load_no

    def changes(self, load_no: int) -> DataFrame:
        """Return the totals a load changed: `previous_total` (null for a new window), `added_amount` and `total`."""
        changes = self.totals.changes(load_no).select(
            *WINDOW_KEY, "previous_total", "added_amount", "total"
        )
        return format_results(changes, self.policy)

    def read(self) -> DataFrame:
        """Return the current totals, each with the `load_no` that last updated it."""
        return format_results(
            self.totals.read().select(*WINDOW_KEY, "total", "load_no"), self.policy
        )

    def _claim_ids(
        self, payments: DataFrame, load_no: int, earlier: list[Commit]
    ) -> list[int]:
        """Commit the load's previously unseen ids, and return the days of the affected windows.

        The days and the load's row count are collected as observed metrics during the writes, saving a scan for each.
        """
        count_observation = Observation()
        days_observation = Observation()
        days = F.collect_set(
            F.when(F.isnotnull("accepted_amount"), _window_day_start())
        ).alias("days")
        new_ids = first_copies_with_accepted_amount(payments, self.policy).select(
            F.xxhash64(*PAYMENT_KEY).alias("id_hash"),
            *PAYMENT_KEY,
            "window_start",
            "accepted_amount",
        )
        with temporary_tables(payments.sparkSession) as materialize:
            if earlier:
                new_ids = materialize(
                    new_ids.observe(count_observation, F.count("*").alias("ids"))
                )
                seen_ids = filter_history_by_load_hashes(
                    self.seen.read(earlier),
                    new_ids,
                    materialize,
                    load_size=count_observation.get["ids"],
                )
                new_ids = new_ids.join(seen_ids, list(PAYMENT_KEY), "left_anti")
            self.seen.write(
                new_ids.sortWithinPartitions("id_hash").observe(days_observation, days),
                load_no,
            )
        return days_observation.get["days"]

    def _settle(self, load: Commit, days: list[int] | None) -> None:
        """Add a load's accepted amounts to the totals. `days` is None when recovering an interrupted load."""
        accepted = self.seen.read([load]).filter(F.col("accepted_amount").isNotNull())
        deltas = accepted.groupBy(*WINDOW_KEY).agg(
            exact_sum("accepted_amount").alias("added_amount")
        )
        if self.totals.versions():
            previous = self.totals.read(
                _build_day_range_filter(accepted, days)
            ).withColumn("previous_total", F.col("total"))
            deltas = deltas.join(
                previous.select(*WINDOW_KEY, "previous_total"), list(WINDOW_KEY), "left"
            )
        else:
            deltas = deltas.withColumn("previous_total", F.lit(None).cast("bigint"))
        updates = {
            "total": exact_add("previous_total", "added_amount"),
            "load_no": F.lit(load.number).cast("bigint"),
        }
        self.totals.upsert(deltas.withColumns(updates), version=load.number)


def filter_history_by_load_hashes(
    history: DataFrame,
    load: DataFrame,
    materialize: Materializer,
    max_broadcast_hashes: int = MAX_BROADCAST_HASHES,
    load_size: int | None = None,
) -> DataFrame:
    """Return the ids in `history` whose `id_hash` occurs in the materialized `load`, without shuffling the history.

    The hash space is split into ranges of up to about `max_broadcast_hashes` load hashes, broadcast one at a time.
    The history files are sorted by hash, so each range scans only the matching part of them.
    Pass `load_size` to avoid counting the load.
    """
    num_ranges = (
        load.count() if load_size is None else load_size
    ) // max_broadcast_hashes + 1
    matches = []
    for start, end in pairwise(
        -(2**63) + 2**64 * i // num_ranges for i in range(num_ranges + 1)
    ):
        in_range = F.col("id_hash").between(start, end - 1)
        hashes = F.broadcast(load.filter(in_range).select("id_hash"))
        matches.append(
            materialize(
                history.filter(in_range)
                .join(hashes, "id_hash", "left_semi")
                .select(*PAYMENT_KEY)
            )
        )
    return reduce(lambda acc, df: acc.union(df), matches)


def _window_day_start() -> Column:
    """Return the start of the UTC day containing `window_start`, in epoch seconds."""
    return F.unix_seconds(floor_to("window_start", DAY))


def _build_day_range_filter(df: DataFrame, days: list[int] | None) -> Column:
    """Build a `window_start` predicate covering every day in `df` with a few ranges that skip the largest gaps.

    `df` is scanned only if `days` is not provided.
    """
    if days is None:
        days = [day for (day,) in df.select(_window_day_start()).distinct().collect()]
    days = sorted(days)
    largest_gaps = sorted(pairwise(days), key=lambda gap: gap[0] - gap[1])[
        : _MAX_DAY_RANGES - 1
    ]
    bounds = sorted(
        [*days[:1], *(day for gap in largest_gaps for day in gap), *days[-1:]]
    )
    predicates = (
        f"window_start >= timestamp_seconds({first_day}) AND window_start < timestamp_seconds({last_day + DAY})"
        for first_day, last_day in zip(bounds[::2], bounds[1::2])
    )
    return F.expr(" OR ".join(predicates) or "false")


def apply_daily_loads(
    payments: DataFrame, folder: str, policy: WindowPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Apply `payments`, which must contain complete days, as one load per UTC arrival date, in date order.

    Returns the stored totals, where `last_load` is the date of the load that last updated each one.
    """
    spark = payments.sparkSession
    min_date = F.lit(_MIN_DATE).cast("date")
    valid = valid_payments(payments)
    staging_path = f"{create_scratch_folder(spark)}/loads"
    with_load_no = valid.withColumn(
        "load_no", F.date_diff(utc_date("arrival_time"), min_date)
    )
    with_load_no.write.partitionBy("load_no").parquet(staging_path)

    store = IncrementalTotals(spark, folder, policy)
    loads = sorted(
        (int(path.rpartition("=")[2]), path)
        for path in find_paths(spark, f"{staging_path}/load_no=*")
    )
    for load_no, path in loads:
        store.apply(spark.read.schema(valid.schema).parquet(path), load_no)
    if not store.seen.commits():
        store.apply(valid)
    last_load = F.date_add(min_date, F.col("load_no").cast("int"))
    return store.read().withColumn("last_load", last_load).drop("load_no")
