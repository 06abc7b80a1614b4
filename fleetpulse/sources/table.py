"""A Hive-partitioned Parquet table whose rows are only ever overwritten by Spark's own writers.

Concurrent appends are supported (see `Table.make_folders`), but a job that replaces or rewrites
partitions must be their only writer.
"""

import json
import secrets
import uuid
from collections.abc import Callable, Collection, Mapping
from contextlib import nullcontext
from dataclasses import dataclass, field, replace
from functools import cached_property
from io import BytesIO
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetpulse.functions.clock import to_utc_ntz, utc_now
from fleetpulse.schemas import Schema, conform, to_ddl
from fleetpulse.session import (
    map_concurrently,
    default_option,
    get_compression_options,
    create_empty_df,
    limit_split_size,
)
from fleetpulse.sources.files import FileSystem, literal_glob
from fleetpulse.sources.partitions import (
    DIGEST_PREFIX,
    Partition,
    get_partition_path,
    decode_value_sql,
    is_long_value_sql,
    build_partition_filter,
    normalize_partitions,
    stored_value,
    encode_value_sql,
    partition_value_sql,
)

# Controls how rows are distributed across tasks, and therefore across output files.
Layout = Callable[[DataFrame], DataFrame]

STAGED_AT = "_staged_at"
# Tenant IDs are arbitrary device input. IDs too long for a directory name are stored in this column.
_LONG_TENANT_COLUMN = "_long_tenant_id"
_OWNER_MARKER = "_fleetpulse"
_PLAN = "_partitions.json"
_READY = "_READY"
_APPLIED = "_APPLIED"
# By default, a job commit deletes the temporary directory of every other job writing to the table.
_CONCURRENT_COMMIT_OPTIONS = {
    "mapreduce.fileoutputcommitter.cleanup.skipped": "true",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
# Write cost depends on file count as well as data size. With Spark's default of 1 MB per task, a
# single task would sequentially write the hundreds of small partitions that late events fall in.
_MIN_BYTES_PER_TASK = ("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
# File budget for skipping the shuffle: files allowed per partition, and rows needed per extra file.
_FEW_FILES, _ROWS_WORTH_A_FILE = 3, 100_000


class UnmanagedFolderError(OSError):
    """Raised when a table directory contains files that this library did not write."""


class WriteResult(NamedTuple):
    """The number of rows written and the partitions they were written to."""

    rows: int
    partitions: set[Partition]


@dataclass(frozen=True)
class Table:
    """A table at `path`. Partition columns are strings; files are sorted by `cluster_by`."""

    spark: SparkSession
    path: str
    declared: Schema
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    # Maps each type-widened column to its physical columns in the data files, oldest first.
    stored_as: Mapping[str, Schema] = field(default_factory=dict)

    @property
    def schema(self) -> Schema:
        return self.current().declared

    def current(self) -> "Table":
        """Return the table with its current schema."""
        return self

    @property
    def file_schema(self) -> Schema:
        """The physical schema of the data files and partition directories."""
        table, columns = self.current(), {}
        for name, data_type in table.declared.items():
            columns |= table.stored_as.get(name, {name: data_type})
        return columns | (
            {_LONG_TENANT_COLUMN: "string"} if "tenant_id" in self.partition_by else {}
        )

    @cached_property
    def fs(self) -> FileSystem:
        return FileSystem(self.spark, self.path)

    @property
    def staged(self) -> "Table":
        """The staging table of row copies left by rewrites, with one partition per rewrite."""
        table = self.current().with_columns({STAGED_AT: "string"})
        return replace(
            table, path=f"{self.path}_staged", partition_by=(STAGED_AT,), cluster_by=()
        )

    def with_columns(self, extra_columns: Schema) -> "Table":
        """Return a copy of this table with additional declared columns."""
        return replace(self, declared={**self.declared, **extra_columns})

    def register(self, name: str) -> None:
        """Register this as an external table in the session catalog, unless the name already exists."""
        options = ", ".join(
            f"'{key}' = '{value}'" for key, value in _CONCURRENT_COMMIT_OPTIONS.items()
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(self.file_schema)}) "
            f"USING parquet OPTIONS ({options}) {partition_clause} LOCATION :path",
            {"path": self.fs.qualified(self.path)},
        )

    # ---- Reading

    def exists(self) -> bool:
        return self.fs.exists(self.path)

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. A table never written to reads as empty."""
        table = self.current()
        paths = self._folders(partitions)
        if not paths:
            return create_empty_df(self.spark, table.schema)
        df = self.spark.read.load(
            paths, "parquet", to_ddl(table.file_schema), basePath=self.path
        )
        df = df.withColumns(
            {name: F.expr(decode_value_sql(name)) for name in self.partition_by}
        )
        if partitions is not None:
            df = df.where(self.within(partitions))
        # Restore long tenant IDs only when present, since this disables partition pruning by tenant.
        if self._has_long_tenants(paths, depth=int(partitions is not None)):
            df = df.withColumn(
                "tenant_id", F.coalesce(_LONG_TENANT_COLUMN, "tenant_id")
            )
        return table._from_file_columns(df)

    def _has_long_tenants(self, paths: Collection[str], depth: int) -> bool:
        if "tenant_id" not in self.partition_by:
            return False
        prefix = f"/tenant_id={DIGEST_PREFIX}"
        levels = self.partition_by.index("tenant_id") - depth
        if levels < 0:
            return any(prefix in path for path in paths)
        return any(
            self.fs.has_match(f"{path}{'/*=*' * levels}{prefix}*") for path in paths
        )

    def _from_file_columns(self, rows: DataFrame) -> DataFrame:
        def build_column_expr(name: str, data_type: str) -> str:
            casts = (
                f"CAST(`{physical_name}` AS {data_type})"
                for physical_name in self.stored_as.get(name, ())
            )
            return (
                f"coalesce({', '.join(casts)}) AS `{name}`"
                if name in self.stored_as
                else f"`{name}`"
            )

        return rows.selectExpr(
            *(
                build_column_expr(name, data_type)
                for name, data_type in self.declared.items()
            )
        )

    def _to_file_columns(self, rows: DataFrame) -> DataFrame:
        latest_physical_names = {
            name: [*columns][-1] for name, columns in self.stored_as.items()
        }
        return conform(rows, self.declared).withColumnsRenamed(latest_physical_names)

    def read_from(self, start_date: str) -> DataFrame:
        """Read rows on or after `start_date`. The first partition column must be a date."""
        split_names = (name.partition("=") for name in self.fs.names_in(self.path))
        return self.read({(day,) for _, _, day in split_names if day >= start_date})

    def files(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """List data files with their partition, size and modification time, without opening them."""
        listing_df = self.spark.read.load(
            self._folders(partitions), "binaryFile", recursiveFileLookup=True
        )
        levels = enumerate(reversed(self.partition_by), start=1)
        files_df = listing_df.select(
            F.expr("path AS file_path"),
            *(
                F.expr(f"{partition_value_sql('path', levels_up)} AS {name}")
                for levels_up, name in levels
            ),
            F.expr("length AS size_bytes"),
            to_utc_ntz(F.col("modificationTime")).alias("modified_at"),
        )
        return (
            files_df if partitions is None else files_df.where(self.within(partitions))
        )

    def partitions(self, among: Collection[Partition] | None = None) -> set[Partition]:
        """Return the partitions that contain data files."""
        return self.partitions_of(self.files(among)) if self._folders(among) else set()

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Return the distinct partitions of this table that `rows` belong to."""
        return {
            tuple(row) for row in rows.select(*self.partition_by).distinct().collect()
        }

    def within(self, partitions: Collection[Partition]) -> Column:
        """Build a predicate that matches rows in the given partitions."""
        return build_partition_filter(self.partition_by, partitions)

    def _folders(self, partitions: Collection[Partition] | None) -> list[str]:
        """Return the directories to scan, so that reading one date does not list the whole table."""
        if partitions is None:
            paths = {self.path}
        else:
            paths = {
                f"{self.path}/{get_partition_path(self.partition_by, partition[:1])}"
                for partition in partitions
            }
        return [literal_glob(path) for path in sorted(paths) if self.fs.exists(path)]

    # ---- Writing

    def claim(self) -> None:
        """Add the ownership marker before writing, rejecting a non-empty unmanaged directory."""
        marker_path = f"{self.path}/{_OWNER_MARKER}"
        if not self.fs.exists(marker_path):
            names = self.fs.names_in(self.path)
            # Overwriting an unpartitioned table deletes its marker, so it may be missing during a rewrite.
            if names and _OWNER_MARKER not in names and not self.unfinished_rewrites():
                raise UnmanagedFolderError(
                    f"{self.path} is not empty and is no fleetpulse table"
                )
            self.fs.make_folder(marker_path)

    def make_folders(self, partitions: Collection[Partition]) -> None:
        """Pre-create partition directories for concurrent writers that may target the same ones.

        A commit renames a new directory into place as a whole, so a second writer's directory would
        end up nested inside the first's. If the directory exists, files are moved individually.
        """
        self.claim()
        for partition in partitions:
            self.fs.make_folder(
                f"{self.path}/{get_partition_path(self.partition_by, partition)}"
            )

    def append(self, rows: DataFrame, layout: Layout | None = None) -> WriteResult:
        """Append rows without modifying existing files."""
        self.claim()
        attempt_id = str(secrets.randbelow(2**31))
        options = _CONCURRENT_COMMIT_OPTIONS | {
            "mapreduce.job.application.attempt.id": attempt_id
        }
        with self.fs.own_folder(f"{self.path}/_temporary/{attempt_id}"):
            return self._write(rows, "append", options, layout)

    def append_values(self, *rows: Mapping) -> None:
        """Atomically append a few metadata rows to an unpartitioned table, without a Spark job."""
        if self.partition_by:
            raise ValueError(f"{self.path} is partitioned")
        schema = to_arrow_schema(StructType.fromDDL(to_ddl(self.schema)))
        buffer = BytesIO()
        pq.write_table(pa.Table.from_pylist(list(rows), schema), buffer)
        self.recover()
        self.claim()
        self.fs.publish_file(self.path, ".parquet", buffer.getvalue())

    def append_missing(
        self, rows: DataFrame, among: Column, fresh: Mapping[str, Column]
    ) -> WriteResult:
        """Idempotently retry an append that may have been partially or fully committed.

        Appends the multiset difference between `rows` and the existing rows matching `among`. Columns
        in `fresh` vary between attempts, so they are excluded from the comparison and set afterwards.
        """
        compare_columns = [f"`{name}`" for name in self.schema if name not in fresh]
        existing_df = self.read().where(among).selectExpr(*compare_columns)
        return self.append(
            rows.selectExpr(*compare_columns)
            .exceptAll(existing_df)
            .withColumns(dict(fresh))
        )

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[Partition],
        layout: Layout | None = None,
    ) -> WriteResult:
        """Overwrite `partitions`, and any other partition present in `rows`, with `rows`.

        Use this for rows derived from other tables, where rerunning the job repairs a failed write.
        """
        self.claim()
        result = self._write(
            rows, "overwrite", {"partitionOverwriteMode": "dynamic"}, layout
        )
        self.claim()
        self.clear(
            normalize_partitions(partitions) - normalize_partitions(result.partitions)
        )
        return result

    def clear(self, partitions: Collection[Partition]) -> None:
        """Delete all rows in the given partitions."""
        self._empty(self.partitions(among=partitions))

    def rewrite(
        self,
        rows: DataFrame,
        partitions: Collection[Partition],
        layout: Layout | None = None,
        *,
        keep_copy: bool = False,
    ) -> WriteResult:
        """Overwrite partitions like `replace`, for rows derived from those same partitions.

        Spark swaps partitions one at a time, so an interruption would lose data. The rows are
        therefore staged first, which lets `recover` finish the swap from the staged copy.
        """
        self.claim()
        self.staged.claim()
        staged_at = f"{utc_now():%Y%m%dT%H%M%S.%f}"
        staging_path = f"{self.staged.path}/{STAGED_AT}={staged_at}"
        with self.fs.own_folder(staging_path) as staging_dir:
            staged_df = self.current()._to_file_columns(rows)
            with limit_split_size(rows.sparkSession) if layout else nullcontext():
                staged_df.write.options(**self._write_options()).parquet(
                    staging_path, "append"
                )
            self.fs.create_text(f"{staging_path}/{_PLAN}", json.dumps(list(partitions)))
            self.fs.create_text(f"{staging_path}/{_READY}")
            staging_dir.keep = True
            result = self._apply_staged(staging_path, layout)
            staging_dir.keep = keep_copy
        return result

    def staging_folders(self) -> list[str]:
        """Return the partition directories of `staged`, oldest first."""
        staging_root = f"{self.path}_staged"
        return [
            f"{staging_root}/{name}"
            for name in self.fs.names_in(staging_root)
            if name.startswith(STAGED_AT)
        ]

    def unfinished_rewrites(self) -> list[str]:
        """Return the staging directories of rewrites that were staged but not fully applied."""
        return [
            staging_path
            for staging_path in self.staging_folders()
            if self.fs.exists(f"{staging_path}/{_READY}")
            and not self.fs.exists(f"{staging_path}/{_APPLIED}")
        ]

    def recover(self) -> None:
        """Complete any interrupted rewrite. Call this before reading a table in order to modify it."""
        for staging_path in self.unfinished_rewrites():
            self._apply_staged(staging_path)

    def _apply_staged(
        self, staging_path: str, layout: Layout | None = None
    ) -> WriteResult:
        partitions = set(
            map(tuple, json.loads(self.fs.read_text(f"{staging_path}/{_PLAN}")))
        )
        table = self.current()
        staged_df = table._from_file_columns(
            self.spark.read.schema(to_ddl(table.file_schema)).parquet(staging_path)
        )
        result = self.replace(staged_df, partitions, layout)
        self.fs.create_text(f"{staging_path}/{_APPLIED}")
        return result

    def _write_options(self) -> dict[str, str]:
        return self.fs.write_options() | get_compression_options(self.spark)

    def _write(
        self, rows: DataFrame, mode: str, options: dict, layout: Layout | None
    ) -> WriteResult:
        # A custom layout may skip the shuffle and leave sorting to the scan tasks, so limit the split size.
        with limit_split_size(rows.sparkSession) if layout else nullcontext():
            return self._save(
                (layout or self.balanced)(self.current()._to_file_columns(rows)),
                mode,
                options,
            )

    def _save(self, rows: DataFrame, mode: str, options: dict) -> WriteResult:
        observation = Observation()
        written_partitions = F.collect_set(
            F.array(*self.partition_by).cast("array<string>")
        )
        # Collect metrics in the write stage, where a retried task is counted only once.
        rows = rows.observe(
            observation,
            F.count("*").alias("rows"),
            F.to_json(written_partitions).alias("filled"),
        )
        encoded_columns = {
            name: F.expr(encode_value_sql(name)) for name in self.partition_by
        }
        if "tenant_id" in self.partition_by:
            encoded_columns[_LONG_TENANT_COLUMN] = F.expr(
                f"if({is_long_value_sql('tenant_id')}, tenant_id, NULL)"
            )
        rows = rows.withColumns(encoded_columns)
        if self.cluster_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.cluster_by)
        writer = rows.write.options(**self._write_options(), **options)
        with default_option(rows.sparkSession, *_MIN_BYTES_PER_TASK):
            writer.partitionBy(*self.partition_by).parquet(self.path, mode)
        metrics = observation.get
        return WriteResult(
            metrics["rows"], set(map(tuple, json.loads(metrics["filled"])))
        )

    def balanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows so that a small partition gets one file and a large one is split across tasks."""
        return rows.hint("rebalance", *self.partition_by) if self.partition_by else rows

    def unshuffled(self, rows: DataFrame) -> DataFrame:
        """Lay out rows read from files without a shuffle, unless that would produce many small files.

        In that case, only the fragmented partitions are shuffled, however large the others are.
        """
        stats = (
            self._placed(rows)
            .groupBy("part")
            .agg(F.count("*"), F.sum("count"))
            .collect()
        )
        excess_files = {
            tuple(part): n_files - _FEW_FILES - n_rows / _ROWS_WORTH_A_FILE
            for part, n_files, n_rows in stats
        }
        if sum(excess_files.values()) <= 0:
            return rows
        fragmented = {
            tuple(part)
            for part, _, n_rows in stats
            if n_rows < _ROWS_WORTH_A_FILE or excess_files[tuple(part)] > 0
        }
        if len(fragmented) == len(stats):
            return self.balanced(rows)
        is_fragmented = self.within(fragmented)
        return rows.where(~is_fragmented).unionByName(
            self.balanced(rows.where(is_fragmented))
        )

    def scatter(self, rows: DataFrame) -> tuple[int, int, int]:
        """Return the file, partition and row counts that writing `rows` without a shuffle would produce."""
        files_df = self._placed(rows)
        return files_df.agg(
            F.count("*"),
            F.size(F.collect_set("part")),
            F.expr("coalesce(sum(count), 0)"),
        ).first()

    def _placed(self, rows: DataFrame) -> DataFrame:
        assignments_df = rows.select(
            F.spark_partition_id().alias("task"),
            F.array(*self.partition_by).alias("part"),
        )
        return assignments_df.groupBy("task", "part").count()

    def _empty(self, partitions: Collection[Partition]) -> None:
        """Truncate partitions with an empty overwrite, which requires SQL on a catalog table."""
        if not partitions:
            return
        self.claim()
        table_name = f"fleetpulse_{uuid.uuid4().hex}"
        self.register(table_name)
        partition_spec = ", ".join(
            f"{column} = :{column}" for column in self.partition_by
        )
        nulls = ", ".join(
            "NULL" for column in self.file_schema if column not in self.partition_by
        )
        statement = f"INSERT OVERWRITE {table_name} PARTITION ({partition_spec}) SELECT {nulls} WHERE false"
        try:
            partition_args = [
                dict(zip(self.partition_by, map(stored_value, p))) for p in partitions
            ]
            map_concurrently(
                self.spark, lambda args: self.spark.sql(statement, args), partition_args
            )
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
