"""Helpers for running vectorized code on size-limited Arrow batches inside Spark tasks."""

import functools
import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from quotelake.sources.location import new_scratch_location

Batches = Iterator[pa.RecordBatch]

# Bytes of text per batch, chosen so that the derived arrays fit in the CPU cache.
CACHE_BYTES = 256 * 2**10

# Each in-flight batch has several off-heap copies, which Spark's memory accounting doesn't track.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 * 2**20

_initialized_contexts = weakref.WeakSet()


def _prepare_session(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, and ship this library to the executors."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    if spark.sparkContext in _initialized_contexts:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    target = new_scratch_location(spark, "code") / f"{package_dir.name}-tasks.zip"
    target.create_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(target.path)
    _initialized_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that depends on this library.

    Workers are reused across tasks, so Arrow shares NumPy's allocator and each task releases freed memory to the OS.
    """

    @functools.wraps(func)
    def wrapper(batches: Batches) -> Batches:
        pa.set_memory_pool(pa.system_memory_pool())
        yield from func(batches)
        pa.system_memory_pool().release_unused()

    _prepare_session(df.sparkSession)
    return df.mapInArrow(wrapper, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with a function that depends on this library. The caller must limit group sizes."""
    _prepare_session(df.sparkSession)
    return df.groupBy(key).applyInArrow(func, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but for two DataFrames cogrouped by ``key``."""
    _prepare_session(left.sparkSession)
    return left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(func, schema)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive chunks of the given sizes, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of identical rows, plus the final end offset."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit`` each. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = CACHE_BYTES, column: str = "text"
) -> Batches:
    """Split batches so that each has at most ``limit`` bytes of text. An oversized row gets its own batch."""
    for batch in batches:
        for chunk in chunk_by_size(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), limit
        ):
            yield batch[chunk]


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a non-null string or binary array, and the value offsets into that view."""
    offsets = sizes_to_offsets(pc.binary_length(values).to_numpy())
    if not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    _, offsets_buffer, data_buffer = values.buffers()
    is_large = values.type in (pa.large_string(), pa.large_binary())
    start = np.frombuffer(
        offsets_buffer, np.int64 if is_large else np.int32, values.offset + 1
    )[-1]
    return np.frombuffer(data_buffer, np.uint8, offsets[-1], start), offsets


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array with one element per slice of ``values`` between consecutive offsets."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )
