"""At-least-once delivery of window results to a keyed or append-only table, with a log of every attempt."""

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.operators.dedup import get_latest_by_seq
from paytally.operators.results import SINK_KEY, with_idempotency_key, rejected_results
from paytally.schemas import POST, UPSERT
from paytally.sinks.commits import CommitTable
from paytally.sinks.keyed import KeyedTable

logger = logging.getLogger(__name__)

DEFAULT_ATTEMPTS = 2


def validate_attempts(attempts: int) -> None:
    """Raise `ValueError` if `attempts` is not positive, since nothing would be written."""
    if attempts <= 0:
        raise ValueError(f"attempts must be positive, got {attempts}")


class ResultSink(ABC):
    """Base class for sinks with a results `table`, a `write_log` of all attempts and a table of `rejected` rows."""

    operation: str

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.write_log = CommitTable(spark, f"{base_dir}/write_log")
        self.rejected = CommitTable(spark, f"{base_dir}/rejected")

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    @abstractmethod
    def store(self, df: DataFrame) -> None:
        """Write keyed results to the table in a single attempt, without updating the write log."""

    def deliver(
        self,
        df: DataFrame,
        attempts: int = DEFAULT_ATTEMPTS,
        delivery: int | None = None,
    ) -> DataFrame:
        """Quarantine results for which no idempotency key can be built, and `send` the rest."""
        validate_attempts(attempts)
        if delivery is None:
            delivery = max(self.rejected.next_number(), self.write_log.next_number())
        self.rejected.write_once(rejected_results(df), delivery)
        return self.send(df, attempts, delivery)

    def send(
        self,
        df: DataFrame,
        attempts: int = DEFAULT_ATTEMPTS,
        delivery: int | None = None,
    ) -> DataFrame:
        """Write `df` `attempts` times, like a producer that retries because its writes are not acknowledged.

        Each attempt is logged before it runs, so failed attempts are recorded too. The call raises only if every
        attempt fails. Reusing a `delivery` number continues its attempt numbering.
        Returns the write log entries for the delivery.
        """
        validate_attempts(attempts)
        keyed_df = with_idempotency_key(df)
        delivery = self.write_log.next_number() if delivery is None else delivery
        first_attempt = len(self.write_log.commits(delivery)) + 1
        failures = 0
        for attempt in range(first_attempt, first_attempt + attempts):
            audit_columns = {
                "attempt": F.lit(attempt),
                "operation": F.lit(self.operation),
            }
            # Read the rows back from the write log so that the results are computed only once.
            keyed_df = self.write_log.write(
                keyed_df.withColumns(audit_columns), delivery
            ).drop(*audit_columns)
            try:
                self.store(keyed_df)
            except Exception:
                failures += 1
                if failures == attempts:
                    raise
                logger.warning(
                    "%s attempt %d of delivery %d failed",
                    self.operation,
                    attempt,
                    delivery,
                    exc_info=True,
                )
        return self.write_log.read(self.write_log.commits(delivery))


class UpsertSink(ResultSink):
    """Sink that keeps one row per idempotency key, so retries and revisions do not create duplicates.

    Duplicate keys within a delivery are resolved by the highest `seq`; without `seq`, they fail the delivery. Across
    deliveries the last write wins, unless `order_by` names a column that orders results across all deliveries.
    """

    operation = UPSERT

    def __init__(
        self, spark: SparkSession, base_dir: str, order_by: str | None = None
    ) -> None:
        super().__init__(spark, base_dir)
        self.table = KeyedTable(spark, f"{base_dir}/table", [SINK_KEY], order_by)

    def read(self) -> DataFrame:
        return self.table.read()

    def store(self, df: DataFrame) -> None:
        self.table.upsert(get_latest_by_seq(df, SINK_KEY))

    def start_from(self, initial_df: DataFrame) -> None:
        """Seed a new sink with `initial_df` and a null `seq`. This is a no-op if the sink has already been written."""
        self.table.upsert(
            initial_df.withColumn("seq", F.lit(None).cast("bigint")), version=0
        )


class AppendSink(ResultSink):
    """Sink that appends on every attempt, so retries create duplicates. Each row includes its idempotency key."""

    operation = POST

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self.table = CommitTable(spark, f"{base_dir}/table")

    def read(self) -> DataFrame:
        return self.table.read()

    def store(self, df: DataFrame) -> None:
        self.table.write(df)
