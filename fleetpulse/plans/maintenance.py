"""Maintenance job: compact and cluster tables, and record their sizes."""

import logging
import math
from collections.abc import Collection, Mapping
from datetime import datetime
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.config import DEFAULTS, Settings
from fleetpulse.operators.joins import sum_by_key
from fleetpulse.operators.layout import bin_pack
from fleetpulse.operators.storage import TARGET_FILE_BYTES, table_sizes
from fleetpulse.schemas import FILE_LISTING
from fleetpulse.session import map_concurrently, default_option, create_empty_df
from fleetpulse.sources.files import count_row_groups
from fleetpulse.sources.lake import Lake
from fleetpulse.sources.partitions import Partition
from fleetpulse.sources.table import Table

log = logging.getLogger(__name__)

# A compaction error on these tables fails the job. Gold can be rebuilt, so its errors are only reported.
ESSENTIAL_TABLES = ("bronze", "silver")
# Small partitions are bin-packed into tasks of up to this size, small enough to sort in memory.
_BYTES_PER_TASK = 24 * 2**20
# Each task adds a scan to the query plan, so large tables are compacted in several rewrites.
_TASKS_PER_REWRITE = 256


def compact(
    table: Table,
    candidate_partitions: Collection[Partition] | None = None,
    *,
    keep_copy: bool = False,
    target_bytes: int = TARGET_FILE_BYTES,
) -> set[Partition]:
    """Rewrite partitions as sorted files of about `target_bytes`, and return the rewritten partitions.

    A partition is skipped only if all its files come from an earlier compaction and none exceeds
    twice the target size. Compacted files are tracked by path hash in a sidecar table.
    """
    table.recover()
    clustered_files = Table(table.spark, f"{table.path}_clustered", {"file": "bigint"})

    def list_files(partitions: Collection[Partition] | None) -> DataFrame:
        return table.files(partitions).withColumn("file", F.xxhash64("file_path"))

    sizes_df = (
        list_files(candidate_partitions)
        .join(
            clustered_files.read().withColumn("is_clustered", F.lit(True)),
            "file",
            "left",
        )
        .groupBy(*table.partition_by)
        .agg(
            F.expr("sum(size_bytes)"),
            F.expr(
                f"bool_or(is_clustered IS NULL OR size_bytes > {2 * target_bytes}) AS is_due"
            ),
        )
    )
    to_compact = {
        tuple(partition): size
        for *partition, size, _ in sizes_df.filter("is_due").collect()
    }
    if to_compact:
        large_partitions = {
            partition: size
            for partition, size in to_compact.items()
            if size > target_bytes
        }
        small_partitions = {
            partition: size
            for partition, size in to_compact.items()
            if size <= target_bytes
        }
        _merge_files(table, small_partitions, keep_copy)
        if large_partitions:
            layout = partial(
                _repartition_by_cluster_range,
                table,
                math.ceil(sum(large_partitions.values()) / target_bytes),
            )
            table.rewrite(
                table.read(large_partitions),
                large_partitions,
                layout,
                keep_copy=keep_copy,
            )
        clustered_files.append(list_files(to_compact).hint("rebalance"))
    return set(to_compact)


def compact_ops_tables(lake: Lake) -> None:
    """Compact the small files that every run adds to the ledger and the other tables under `ops`.

    The ingested files log is skipped because its streaming readers track progress by file.
    """

    def compact_table(table: Table) -> None:
        table.recover()
        if sum(name.endswith(".parquet") for name in table.fs.names_in(table.path)) > 1:
            table.rewrite(table.read().hint("rebalance"), ())

    tables = (
        lake.silver_progress,
        lake.silver_versions,
        lake.changed_partitions,
        lake.table_sizes,
    )
    map_concurrently(lake.spark, compact_table, (lake.ledger.entries, *tables))


def _merge_files(table: Table, sizes: Mapping[Partition, int], keep_copy: bool) -> None:
    """Merge each partition into one file. A single task reads all of its files to avoid a shuffle."""
    bin_capacity = min(
        _BYTES_PER_TASK,
        sum(sizes.values()) / table.spark.sparkContext.defaultParallelism,
    )
    groups = bin_pack(
        {partition: sizes[partition] for partition in sorted(sizes, key=repr)},
        bin_capacity,
    )

    def repartition_if_split(rows: DataFrame) -> DataFrame:
        # Spark splits files only at row group boundaries. If no file has multiple row groups, this check reads no rows.
        splittable_files = [
            file
            for file in rows.inputFiles()
            if count_row_groups(table.spark, file) > 1
        ]
        file_count, partition_count, _ = table.scatter(
            rows.filter(F.input_file_name().isin(splittable_files))
        )
        return (
            rows
            if file_count == partition_count
            else rows.repartition(*table.partition_by)
        )

    for offset in range(0, len(groups), _TASKS_PER_REWRITE):
        batch = groups[offset : offset + _TASKS_PER_REWRITE]
        batch_df = reduce(
            DataFrame.union, (table.read(group).coalesce(1) for group in batch)
        )
        # Spark would otherwise run a union of single-partition DataFrames as one task.
        with default_option(table.spark, "spark.sql.unionOutputPartitioning", "false"):
            table.rewrite(
                batch_df, list(chain(*batch)), repartition_if_split, keep_copy=keep_copy
            )


def _repartition_by_cluster_range(
    table: Table, tasks: int, rows: DataFrame
) -> DataFrame:
    """Split large partitions by range partitioning on the clustering columns."""
    # The row hash lets rows with the same device and timestamp spread across multiple files.
    return rows.repartitionByRange(
        tasks, *table.partition_by, *table.cluster_by, F.xxhash64(*rows.columns)
    )


def list_data_files(lake: Lake) -> DataFrame:
    """Return one row per data file. Copies retained by compaction use their modification time as `removed_at`."""
    listing_df = create_empty_df(lake.spark, FILE_LISTING)
    for name, table in lake.tables().items():
        date_cols = [
            column for column in table.partition_by if column.endswith("_date")
        ]
        active_df = table.files().withColumnsRenamed(
            dict.fromkeys(date_cols[:1], "partition_date")
        )
        superseded_df = table.staged.files().withColumn(
            "removed_at", F.col("modified_at")
        )
        for files_df in (active_df, superseded_df):
            labeled_df = files_df.withColumn("table_name", F.lit(name))
            listing_df = listing_df.unionByName(labeled_df, allowMissingColumns=True)
    return listing_df.select(*FILE_LISTING)


def run_maintenance(
    lake: Lake, now: datetime, settings: Settings = DEFAULTS
) -> dict[str, str]:
    """Compact the tables and append every table's size to `table_sizes`.

    Superseded rows stay readable in each table's `staged` copy. After the retention period they are
    reported as `reclaimable_bytes`, for a storage lifecycle rule to delete. Returns an error message
    for each table that failed to compact. No other job may write while this one runs.
    """
    failures = {}

    def try_compact(table_entry: tuple[str, Table]) -> int:
        name, table = table_entry
        try:
            return len(compact(table, keep_copy=True))
        except Exception as error:
            if name in ESSENTIAL_TABLES:
                raise
            log.warning("could not compact %s", name, exc_info=True)
            failures[name] = str(error)
            return 0

    with lake.ledger.attempt("maintenance") as attempt:
        tables = [
            (name, table) for name, table in lake.tables().items() if table.partition_by
        ]
        partition_count = sum(map_concurrently(lake.spark, try_compact, tables))
        log.info("compacted %d partitions", partition_count)
        compact_ops_tables(lake)
        sizes_df = table_sizes(
            list_data_files(lake), now, settings.superseded_retention_hours
        )
        attempt.row_count = lake.table_sizes.append(sizes_df).rows
    return failures


def audit_compaction(
    lake: Lake, table_names: Collection[str], listing_before_df: DataFrame
) -> DataFrame:
    """Return each partition's row count, device count, size, and file counts before and after compaction.

    The tables must be partitioned by date and tenant.
    """
    keys = ["table_name", "partition_date", "tenant_id"]

    def count_rows_and_devices(name: str) -> DataFrame:
        table = lake.table(name)
        return (
            table.read()
            .withColumns(
                {
                    "table_name": F.lit(name),
                    "partition_date": F.col(table.partition_by[0]),
                }
            )
            .groupBy(*keys)
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("device_id").alias("device_count"),
            )
        )

    is_active = "removed_at IS NULL"
    before_df = listing_before_df.filter(is_active).selectExpr(
        *keys, "1 AS files_before"
    )
    after_df = (
        list_data_files(lake)
        .filter(is_active)
        .selectExpr(*keys, "1 AS files_after", "size_bytes")
    )
    return sum_by_key(
        keys, *map(count_rows_and_devices, table_names), before_df, after_df
    ).filter(F.col("table_name").isin(*table_names))
