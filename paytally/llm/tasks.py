"""Run Arrow and NumPy code in Spark tasks, on record batches of bounded size."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paytally.storage import create_scratch_folder, write_file

# The intermediate arrays for a batch of text take tens of times as much memory as the batch itself.
MAX_BATCH_BYTES = 2 * 1024 * 1024

# Output columns in schema order, each a list, a NumPy array or an Arrow array.
Columns = Iterable[Sequence | np.ndarray | pa.Array]

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to batches of up to `MAX_BATCH_BYTES`, without a shuffle. An oversized row is passed whole."""
    return _map_partitions(
        df, lambda batches: map(func, split_batches(batches)), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[str],
    func: Callable[[tuple[int, ...], Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Group by the integer columns `keys` and call `func` with each group's key and batches, sorted by `sort_cols`.

    Unlike `applyInArrow`, this sends many groups to Python at once, which matters when most of them are tiny.
    """

    def apply_per_group(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for key, keyed_batches in groupby(
            _split_batches_by_key(batches, keys), key=itemgetter(0)
        ):
            yield from func(key, map(itemgetter(1), keyed_batches))

    return _map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys, *sort_cols),
        apply_per_group,
        schema,
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Recursively halve batches until each fits in `MAX_BATCH_BYTES` or has a single row."""
    for batch in batches:
        if batch.num_rows == 1 or batch.nbytes <= MAX_BATCH_BYTES:
            yield batch
        else:
            half = batch.num_rows // 2
            yield from split_batches((batch.slice(0, half), batch.slice(half)))


def utf8_values(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes. Note that `split` and `lower` on bytes only affect ASCII characters."""
    return texts.cast(pa.large_binary()).to_pylist()


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets: the start of each text, then the end of the last."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    _ship_package_to_executors(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
    """Split batches wherever the key changes and yield `(key, slice)` pairs."""
    for batch in batches:
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), batch.num_rows]):
            yield tuple(key_values[start].tolist()), batch.slice(start, end - start)


def _ship_package_to_executors(spark: SparkSession) -> None:
    """Ship the package source to the executors once per application, so they do not need it installed."""
    sc = spark.sparkContext
    if sc in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    path = f"{create_scratch_folder(spark)}/{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    write_file(spark, path, zip_buffer.getvalue())
    sc.addPyFile(path)
    _contexts_with_package.add(sc)
