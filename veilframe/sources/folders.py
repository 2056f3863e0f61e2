"""Temporary directories and file system helpers for storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_scoped_temp_folders: ContextVar[list] = ContextVar(
    "scratch folders made in the current scope"
)


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under the shared folder that the session names in `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="veilframe-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/veilframe-{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a new temporary directory as Parquet and read them back.

    This snapshots the data, truncates its lineage in a way that tolerates executor loss, and gives
    the optimizer accurate size statistics. The files may contain unmasked values, so the directory is deleted
    when the enclosing `scratch_scope` exits, or at application shutdown if there is no scope.
    """
    spark = rows.sparkSession
    temp_dir = new_temp_path(spark, "scratch")
    rows.write.parquet(temp_dir)
    file_system, path = _resolve_hadoop_path(spark, temp_dir)
    file_system.deleteOnExit(path)
    _scoped_temp_folders.get([]).append((file_system, path))
    return spark.read.schema(rows.schema).parquet(temp_dir)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the directories materialized in the block on exit. Use only when the block writes out all its results."""
    temp_dirs: list = []
    token = _scoped_temp_folders.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for file_system, path in temp_dirs:
            file_system.cancelDeleteOnExit(path)
            file_system.delete(path, True)


def contains_files(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a file or a non-empty directory."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path) and file_system.listStatusIterator(path).hasNext()


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified URI, with the scheme and authority that Spark would use."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file to any Hadoop-compatible file system, failing if the file already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(bytearray(content))


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
