"""Hadoop file system utilities and shared scratch storage for the Spark session."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Writes a DataFrame to shared storage and reads it back, so it is computed only once.
Materializer = Callable[[DataFrame], DataFrame]


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def _glob_status(spark: SparkSession, pattern: str) -> JavaObject | None:
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return fs.globStatus(hadoop_path)


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    return sorted(
        status.getPath().toString() for status in _glob_status(spark, pattern) or []
    )


def find_paths_recursive(
    spark: SparkSession, directory: str, name_pattern: str
) -> list[str]:
    """Recursively list the paths under `directory` whose basename matches a glob pattern."""
    matches = []
    while _glob_status(spark, f"{directory}/*"):
        matches += find_paths(spark, f"{directory}/{name_pattern}")
        directory += "/*"
    return matches


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent directories."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. Fails if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def pin_settings(spark: SparkSession, directory: str, **settings: int) -> None:
    """Persist the settings that the data in `directory` depends on. Raises `ValueError` if one later changes."""
    pinned = dict(
        path.rpartition("/")[2].split("=")
        for path in find_paths(spark, f"{directory}/_settings/*=*")
    )
    for name, value in settings.items():
        if name not in pinned:
            create_marker(spark, f"{directory}/_settings/{name}={value}")
        elif pinned[name] != str(value):
            raise ValueError(
                f"{directory} was written with {name}={pinned[name]}, so it cannot continue with {value}"
            )


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to `target`, which must not already exist."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on paths that the caller named and wrote during this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def _scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to the system temp directory in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def _unique_path(root: str) -> str:
    return f"{root.rstrip('/')}/paytally-{uuid.uuid4().hex}"


def _write_and_read(df: DataFrame, directory: str) -> DataFrame:
    path = _unique_path(directory)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_scratch_folder(spark: SparkSession) -> str:
    """Make a new folder under `spark.checkpoint.dir`, which lasts until the application ends."""
    scratch_dir = _unique_path(_scratch_root(spark))
    fs, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared scratch storage and read it back, so it is computed once and survives executor loss."""
    return _write_and_read(df, create_scratch_folder(df.sparkSession))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer whose tables are deleted on leaving the block, so long-running jobs do not leak storage."""
    scratch_dir = _unique_path(_scratch_root(spark))
    try:
        yield lambda df: _write_and_read(df, scratch_dir)
    finally:
        remove_folder(spark, scratch_dir)
