"""DataFrame builders and helpers for the corpus tests. All texts here are synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key document size count ticket stratum cuts copies target draw group node root lines removed_runs n_words "
    "failure_bits kept score terms counts toxic spans vector shard dimension main_text a.b".split()
)
PYTHON_OPERATORS = ("Python", "Pandas", "Arrow")


def random_text(seed: int, num_words: int = 80) -> str:
    """Generate a text of random words that is different for each seed."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from a dict of texts by id, or from tuples with optional `lang` and `source`."""
    rows = rows.items() if isinstance(rows, dict) else rows
    return spark.createDataFrame(
        [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
