"""Utilities for operators that run Python code on executors."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from fleetpulse.sources.files import FileSystem
from fleetpulse.sources.scratch import make_scratch_path

# Bytes of text a task processes at a time. A larger document gets its own block.
BLOCK_BYTES = 8 << 20

_BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).resolve().parent.parent
_shipped_contexts = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Configure a session to run this package's Python tasks.

    Unless a size is already configured, subsequent Arrow batches are capped to fit in one block. Spark's
    default batches are many times larger, and several copies of each are held outside the executor heap.
    """
    if spark.conf.get(_BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(_BATCH_BYTES_OPTION, BLOCK_BYTES * 15 // 16)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Distribute this library so that executors can import it without installing it.

    If it was loaded from an archive, as with `--py-files`, Spark has already distributed it.
    """
    if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
    scratch_dir = make_scratch_path(spark, "library")
    fs = FileSystem(spark, scratch_dir)
    spark.sparkContext.addPyFile(
        fs.qualified(fs.publish_file(scratch_dir, ".zip", buffer.getvalue()))
    )
    _shipped_contexts.add(spark.sparkContext)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this library. Workers reuse it, including its caches, across tasks."""
    prepare_workers(spark)
    return spark.sparkContext.broadcast(value)


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most `block_bytes` of `text`, or a single oversized row."""
    for batch in batches:
        row_offsets = offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < len(batch):
            stop = max(
                start + 1,
                np.searchsorted(row_offsets, row_offsets[start] + block_bytes, "right")
                - 1,
            )
            yield batch[start:stop]
            start = stop


def offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def to_python_objects(array: pa.Array) -> np.ndarray:
    """Convert a string or binary array to Python objects, several times faster than `to_pylist`."""
    return array.to_numpy(zero_copy_only=False)


def decoded(texts: pa.Array) -> Iterator[str]:
    """Decode binary values as UTF-8. Malformed bytes, which Spark allows in strings, become U+FFFD."""
    return (text.decode(errors="replace") for text in to_python_objects(texts))


class MemoCache(dict):
    """Memoization cache for short string keys. A hit is a plain dict lookup; the cache is cleared when full."""

    MAX_ENTRIES, MAX_CHARS = 1 << 19, 32

    def __init__(self, compute: Callable[[str], object]):
        self._compute = compute

    def __missing__(self, key: str) -> object:
        result = self._compute(key)
        if len(key) <= self.MAX_CHARS:
            if len(self) >= self.MAX_ENTRIES:
                self.clear()
            self[key] = result
        return result
