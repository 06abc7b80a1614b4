"""SparkSession creation and helpers for configuration, caching and concurrent jobs."""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.schemas import Schema, to_ddl

DEFAULT_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution splits skewed joins and oversized table partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording Python call sites costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_JOBS = 8

_option_users: Counter[tuple[SparkSession, str]] = Counter()
_option_lock = Lock()


def build_session(
    app_name: str = "fleetpulse",
    master: str | None = None,
    options: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Omit `master` when running under `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_option(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark option, unless it is already explicitly configured.

    Contexts are reference-counted so they can overlap across threads; the last to exit unsets the option.
    """
    key = (spark, name)
    with _option_lock:
        is_managed = key in _option_users or spark.conf.get(name, None) is None
        if is_managed:
            spark.conf.set(name, value)
            _option_users[key] += 1
    try:
        yield
    finally:
        with _option_lock:
            if is_managed:
                _option_users[key] -= 1
                if not _option_users[key]:
                    del _option_users[key]
                    spark.conf.unset(name)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit parallel file listing to one task per core instead of one per path."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return default_option(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
    )


def pack_small_files(spark: SparkSession) -> AbstractContextManager:
    """Temporarily lower the file open cost so a task can read hundreds of small files.

    Spark's default cost of 4 MB per file limits a task to 32 files.
    """
    return default_option(spark, "spark.sql.files.openCostInBytes", "256k")


def limit_split_size(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap the input split size so each task can sort its Parquet input in memory."""
    return default_option(spark, "spark.sql.files.maxPartitionBytes", "32m")


def get_compression_options(spark: SparkSession) -> dict[str, str]:
    """Return zstd writer options, unless a codec is already configured.

    Zstd halves the size of event ids, which snappy cannot compress.
    """
    if spark.conf.get("spark.sql.parquet.compression.codec", None):
        return {}
    return {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Temporarily enable shuffle file cleanup after each action instead of waiting for garbage collection."""
    return default_option(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def create_literal_df(
    spark: SparkSession, schema: Schema, rows: Iterable[Mapping] = ()
) -> DataFrame:
    """Create a DataFrame from a few metadata rows without a Python worker. Missing keys become null."""
    row_array = F.from_json(
        F.lit(json.dumps(list(rows), default=_to_isoformat)),
        f"array<struct<{to_ddl(schema)}>>",
    )
    return spark.range(1, numPartitions=1).select(F.inline(row_array))


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from query plans."""
    return create_literal_df(spark, schema).limit(0)


def _to_isoformat(moment) -> str:
    return moment.isoformat()


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, so expensive downstream work uses all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Partitions on lost executors are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def map_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Apply `func` to each item, running independent Spark actions concurrently in the caller's job group.

    Wait for all calls to finish before raising the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Like `concurrently`, for steps that each do something else."""
    return map_concurrently(spark, lambda step: step(), steps)
