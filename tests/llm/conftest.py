import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from paytally.llm.queries import load_word_vocabulary
from paytally.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def spark(spark: SparkSession) -> SparkSession:
    """A session in ANSI mode, where an out-of-range index or an overflow raises an error instead of returning null."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", "true")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session


@pytest.fixture(scope="session")
def sample_documents(sample_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def sample_texts(sample_documents) -> dict[int, str]:
    return {doc_id: row["text"] for doc_id, row in sample_documents.items()}


@pytest.fixture(scope="session")
def sample_labels(sample_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_word_vocabulary()
