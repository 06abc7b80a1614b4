"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.session import get_compression_options
from fleetpulse.sources.files import FileSystem


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetpulse-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared scratch root."""
    return f"{get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once.

    This truncates lineage in a way that survives executor loss and gives the optimizer accurate
    size statistics, so it broadcasts the result only when it is small.
    """
    return _round_trip_parquet(rows, make_scratch_path(rows.sparkSession, purpose))


@contextmanager
def materialized(rows: DataFrame, purpose: str, **options: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the scratch table when the context exits."""
    path = make_scratch_path(rows.sparkSession, purpose)
    with FileSystem(rows.sparkSession, path).own_folder(path):
        yield _round_trip_parquet(rows, path, **options)


def materialized_compressed(
    rows: DataFrame, purpose: str
) -> AbstractContextManager[DataFrame]:
    """Like `materialized`, but with the lake tables' compression settings, for staging full rows before a write."""
    return materialized(rows, purpose, **get_compression_options(rows.sparkSession))


def _round_trip_parquet(rows: DataFrame, path: str, **options: str) -> DataFrame:
    rows.write.options(
        **FileSystem(rows.sparkSession, path).write_options(), **options
    ).parquet(path, "append")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
