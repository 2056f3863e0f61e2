"""Run NumPy code on the executors in size-bounded Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from veilframe.sources.folders import new_temp_path, write_file

# Vectorized code needs roughly 20x its input size in memory, so Spark's batches are split to about this size.
SLICE_BYTES = 3 << 20

_contexts_with_library: WeakSet = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Send this library to the Python workers, once per application, so that it need not be installed there."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    # If the package is not a directory, it was loaded from an archive that spark-submit has already distributed.
    if package_dir.is_dir():
        with zipfile.ZipFile(
            zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        zip_path = new_temp_path(spark, "code") + ".zip"
        write_file(spark, zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
    _contexts_with_library.add(spark.sparkContext)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to each size-bounded slice of `df`, producing batches with the given schema."""
    ship_library(df.sparkSession)
    return df.mapInArrow(lambda batches: map(func, slice_batches(batches)), schema)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices, preserving row order. Only a single-row slice can exceed `SLICE_BYTES`."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > SLICE_BYTES:
            midpoint = batch.num_rows // 2
            yield from slice_batches([batch.slice(0, midpoint), batch.slice(midpoint)])
        elif batch.num_rows:
            yield batch
            # Release memory freed while processing the slice; NumPy cannot reuse it while Arrow's pool retains it.
            pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of string or binary values and their offsets. Nulls are treated as empty."""
    values = pc.fill_null(values.cast(pa.large_binary()), b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of `values` between consecutive offsets, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
