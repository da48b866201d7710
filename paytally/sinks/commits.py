"""Parquet tables made up of immutable, numbered commits.

Each write goes to a new directory, `<table>/_<number>/<uuid>`, and is committed once Spark writes the `_SUCCESS`
marker there. Readers therefore never see partial writes, a DataFrame keeps reading the snapshot it was created
from, and no job has to delete or overwrite data. A table supports only one writer at a time.

The underscore prefix hides commits from a direct read of the table root, so that read fails instead of combining
multiple versions. Each commit directory is standard Parquet.
"""

import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paytally.storage import find_paths, remove_folder

SUCCESS_MARKER = "_SUCCESS"


class Commit(NamedTuple):
    """The number and path of a completed write."""

    number: int
    path: str


class CommitTable:
    """A directory of numbered commits. Read all commits for append semantics, or the latest for overwrite semantics."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._schema: StructType | None = None
        self._next_number: int | None = None
        self._written: list[Commit] = []

    def commits(self, number: int | None = None) -> list[Commit]:
        """List completed commits in ascending order, optionally filtered to commit `number`."""
        return self._completed("_*" if number is None else self._label(number))

    def commits_after(self, number: int) -> list[Commit]:
        """List completed commits numbered above `number`, without scanning the other commit directories."""
        if number < 0:
            return self.commits()
        dir_name = self._label(number)
        patterns = [
            f"{dir_name[:i]}[{int(digit) + 1}-9]*"
            for i, digit in enumerate(dir_name)
            if digit < "9"
        ]
        return self._completed(f"{{{','.join(patterns)}}}") if patterns else []

    def latest(self) -> list[Commit]:
        """Return a list with the latest completed commit, if any, without scanning older commit directories."""
        for commit_dir in reversed(find_paths(self.spark, f"{self.path}/_*")):
            if completed := self._completed(commit_dir.rpartition("/")[2]):
                return completed[-1:]
        return []

    def next_number(self) -> int:
        """Return the next commit number. A cached value avoids relisting the table unless another writer used it."""
        if self._next_number is None or self.commits(self._next_number):
            self._next_number = max(
                (commit.number + 1 for commit in self.latest()), default=0
            )
        return self._next_number

    def write(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Commit `df` under `number` (the next commit number by default) and return the stored rows."""
        number = self.next_number() if number is None else number
        path = f"{self.path}/{self._label(number)}/{uuid.uuid4().hex}"
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path)
        self._schema = df.schema
        self._next_number = number + 1 if number == self._next_number else None
        self._written.append(Commit(number, path))
        return self.read(self._written[-1:])

    def write_once(self, df: DataFrame, number: int) -> DataFrame:
        """Commit `df` idempotently, skipping the write if `number` is already committed, and return the stored rows."""
        existing_commits = self.commits(number)
        return (
            self.read(existing_commits) if existing_commits else self.write(df, number)
        )

    def read(self, commits: Iterable[Commit] | None = None) -> DataFrame:
        """Read the given commits (all by default) using the most recently written schema."""
        paths = [
            commit.path for commit in (self.commits() if commits is None else commits)
        ]
        if not paths:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        schema = self._schema or self.spark.read.parquet(paths[-1]).schema
        return self.spark.read.schema(schema).parquet(*paths)

    def read_latest(self) -> DataFrame:
        """Read the latest commit."""
        return self.read(self.latest())

    def discard_own_commits(self, keep: int) -> None:
        """Delete all but the last `keep` commits written by this instance. Use only for intermediate tables."""
        while len(self._written) > keep:
            path = self._written.pop(0).path
            parent_dir = path.rpartition("/")[0]
            is_only_write = len(find_paths(self.spark, f"{parent_dir}/*")) == 1
            remove_folder(self.spark, parent_dir if is_only_write else path)

    def _completed(self, dir_pattern: str) -> list[Commit]:
        markers = find_paths(
            self.spark, f"{self.path}/{dir_pattern}/*/{SUCCESS_MARKER}"
        )
        return sorted(
            Commit(int(marker.split("/")[-3][1:]), marker.rpartition("/")[0])
            for marker in markers
        )

    @staticmethod
    def _label(number: int) -> str:
        return f"_{number:012d}"
