"""A keyed table that implements upserts on plain Parquet, which does not support MERGE."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.operators.dedup import get_latest_rows
from paytally.sinks.commits import Commit, CommitTable

COMPACTION_INTERVAL = 16

_VERSION = "_version"
_TIERS = ("changes", "merged_once", "merged_twice", "snapshots")


class KeyedTable:
    """A merge-on-read table: upserts write only the changed rows, and reads return the latest row per key.

    By default the last write wins. With `order_by`, the row with the highest value in that column wins instead,
    so replaying a stale write after a newer one has no effect.

    Compaction is tiered: once a tier has `merge_every` commits, they are merged into one commit in the next tier,
    and the top tier holds full snapshots. With the default of 16, a read opens at most 46 commits, and the full
    table is rewritten once every 4,096 upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order_by: str | None = None,
        merge_every: int = COMPACTION_INTERVAL,
    ) -> None:
        self.keys = tuple(keys)
        self.order_by = order_by
        self.merge_every = merge_every
        self._tiers = [CommitTable(spark, f"{path}/{name}") for name in _TIERS]
        self._changes = self._tiers[0]

    def versions(self) -> list[int]:
        """Return the version numbers of all upserts in ascending order."""
        return [commit.number for commit in self._changes.commits()]

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert or replace the entire row for each key in `df`. Keys must be unique within `df`."""
        version = self._changes.next_number() if version is None else version
        self._changes.write_once(
            df.withColumn(_VERSION, F.lit(version).cast("bigint")), version
        )
        self._merge_full_tiers()

    def changes(self, version: int) -> DataFrame:
        """Return the rows written by the upsert with the given `version`."""
        return self._changes.read(self._changes.commits(version)).drop(_VERSION)

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Return the current rows. `key_filter` is a predicate on the key columns that is pushed down to the scan."""
        return self._merge(self._current_commits(), key_filter).drop(_VERSION)

    def compact(self) -> str:
        """Write the current rows as a snapshot and return its path, which any Parquet reader can open.

        This is safe to run concurrently with upserts: the snapshot takes the version of the last upsert it includes.
        """
        commits = self._current_commits()
        snapshots = self._tiers[-1]
        snapshots.write_once(self._merge(commits), commits[-1].number)
        return snapshots.commits(commits[-1].number)[-1].path

    def _current_commits(self) -> list[Commit]:
        return [commit for tier in reversed(self._current_tiers()) for commit in tier]

    def _current_tiers(self) -> list[list[Commit]]:
        """Return each tier's commits that have not been compacted into a higher tier, lowest tier first."""
        commits_by_tier = [self._tiers[-1].latest()]
        for tier in reversed(self._tiers[:-1]):
            last_compacted = max(
                (commit.number for commits in commits_by_tier for commit in commits),
                default=-1,
            )
            commits_by_tier.insert(0, tier.commits_after(last_compacted))
        return commits_by_tier

    def _merge_full_tiers(self) -> None:
        for level, next_tier in enumerate(self._tiers[1:]):
            commits = self._current_tiers()[level]
            if len(commits) < self.merge_every:
                return
            if next_tier is self._tiers[-1]:
                self.compact()
            else:
                next_tier.write_once(self._merge(commits), commits[-1].number)

    def _merge(
        self, commits: list[Commit], key_filter: Column | None = None
    ) -> DataFrame:
        df = self._changes.read(commits)
        if key_filter is not None:
            df = df.filter(key_filter)
        if len(commits) == 1:
            return df
        return get_latest_rows(
            df,
            self.keys,
            F.struct(self.order_by, _VERSION) if self.order_by else _VERSION,
        )
