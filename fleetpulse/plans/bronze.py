"""Bronze job: append every line of every landing zone file exactly once, without validation."""

import json
import math
from collections.abc import Mapping
from contextlib import AbstractContextManager
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fleetpulse.config import DEFAULTS, Settings
from fleetpulse.operators.landing import (
    get_corrupt_lines,
    infer_undeclared_field_types,
    ingest_time_columns,
    parse_lines,
)
from fleetpulse.session import (
    cached,
    map_concurrently,
    create_literal_df,
    pack_small_files,
)
from fleetpulse.sources.evolving import EvolvingTable
from fleetpulse.sources.lake import Lake
from fleetpulse.sources.landing import LandingZone
from fleetpulse.sources.scratch import materialized
from fleetpulse.sources.table import Table

# Split a backlog into loads of about this many files, so that a failure only requires retrying one load.
FILES_PER_LOAD = 50_000

# Maps each file in a load to the start time of an earlier load attempt, or None if there was none.
PendingFiles = Mapping[str, datetime | None]


def run_bronze(
    lake: Lake, landing: LandingZone, now: datetime, settings: Settings = DEFAULTS
) -> int:
    """Ingest pending landing zone files into bronze and return the number of rows appended."""
    with (
        lake.ledger.attempt("bronze") as attempt,
        pack_small_files(lake.spark),
        find_pending_files(lake, landing.files()) as backlog_df,
    ):
        num_loads = math.ceil(backlog_df.count() / FILES_PER_LOAD)
        for load_index in range(num_loads):
            # Spark needs the load's file paths on the driver to plan the scan.
            if pending_files := dict(
                backlog_df.filter(
                    f"pmod(xxhash64(file_path), {num_loads}) = {load_index}"
                ).collect()
            ):
                attempt.row_count += load_files(
                    lake,
                    landing.read(pending_files),
                    pending_files,
                    now,
                    lane="batch",
                    evolve=settings.evolve_schema,
                )
    return attempt.row_count


def find_pending_files(
    lake: Lake, files_df: DataFrame
) -> AbstractContextManager[DataFrame]:
    """Find each `file_path` not yet fully ingested, with its first load attempt time in `begun_at`, if any."""
    ingest_log_df = lake.ingested_files.read().withColumnRenamed(
        "_source_file", "file_path"
    )
    file_status_df = (
        files_df.join(ingest_log_df, "file_path", "left")
        .groupBy("file_path")
        .agg(
            F.min("_ingest_timestamp").alias("begun_at"),
            F.max("is_complete").alias("is_complete"),
        )
    )
    return materialized(
        file_status_df.filter("is_complete IS NOT TRUE").drop("is_complete"),
        "outstanding-files",
    )


def filter_pending_lines(
    lake: Lake, lines_df: DataFrame
) -> tuple[DataFrame, PendingFiles]:
    """Filter a micro-batch to files not yet fully ingested, and return their lines and the files.

    The ingest log grows with every micro-batch, so it is filtered by file path hash and never joined.
    """
    path_hashes = _collect_file_path_hashes(lines_df)
    pending_files = dict.fromkeys(path_hashes)
    if pending_files:
        hash_filter = (
            f"xxhash64(_source_file) IN ({', '.join(map(str, path_hashes.values()))})"
        )
        for entry in lake.ingested_files.read().filter(hash_filter).collect():
            path = entry["_source_file"]
            started_at = entry["_ingest_timestamp"]
            if entry.is_complete:
                pending_files.pop(path, None)
            elif path in pending_files:
                pending_files[path] = min(
                    filter(None, (pending_files[path], started_at)), default=None
                )
    if len(pending_files) < len(path_hashes):
        lines_df = lines_df.join(
            F.broadcast(_names(lake, pending_files)), "file_path", "semi"
        )
    return lines_df, pending_files


def _collect_file_path_hashes(lines_df: DataFrame) -> dict[str, int]:
    """Map each `file_path` in a micro-batch to its hash, in one pass without a shuffle."""
    observation = Observation()
    path_hashes_sql = (
        "to_json(map_from_entries(collect_set(struct(file_path, xxhash64(file_path)))))"
    )
    lines_df.observe(observation, F.expr(path_hashes_sql).alias("names")).write.save(
        format="noop", mode="append"
    )
    return json.loads(observation.get["names"])


def _names(lake: Lake, pending_files: PendingFiles) -> DataFrame:
    return create_literal_df(
        lake.spark,
        {"file_path": "string"},
        ({"file_path": path} for path in pending_files),
    )


def load_files(
    lake: Lake,
    lines_df: DataFrame,
    pending_files: PendingFiles,
    now: datetime,
    *,
    lane: str,
    evolve: bool,
) -> int:
    """Append `lines_df`, the contents of `pending_files`, skipping rows already written to bronze.

    Each file is logged in `ingested_files` before its rows are written and again on completion.
    Files from an interrupted load are compared with bronze row by row.
    """
    if not pending_files:
        return 0

    # Log entries record the earliest ingest timestamp that any row from these files can have.
    prior_start_times = [
        started_at for started_at in pending_files.values() if started_at
    ]
    earliest_ts = min([*prior_start_times, now])
    base_entry = {
        "_ingest_timestamp": earliest_ts,
        "_ingest_date": earliest_ts.date().isoformat(),
        "lane": lane,
    }
    partial_write_filter = None
    if prior_start_times:
        partial_write_filter = (
            F.col("_ingest_date") >= base_entry["_ingest_date"]
        ) & F.col("_source_file").isin(_names(lake, pending_files))

    def log_file_status(is_complete: bool) -> None:
        entries = (
            base_entry | {"_source_file": path, "is_complete": is_complete}
            for path in pending_files
        )
        # Write a load's entries as a single file so that downstream streams see them atomically.
        lake.ingested_files.append_values(*entries)

    log_file_status(is_complete=False)
    appended_count = append_lines(
        lake.bronze,
        lake.ingest_errors,
        lines_df,
        now,
        evolve=evolve,
        leftovers=partial_write_filter,
    )
    log_file_status(is_complete=True)
    return appended_count


def append_lines(
    bronze_table: EvolvingTable,
    error_table: Table,
    lines_df: DataFrame,
    now: datetime,
    *,
    evolve: bool = False,
    leftovers: Column | None = None,
) -> int:
    """Parse lines into `bronze_table` and return the number of rows appended.

    The raw text of corrupt lines is written to `error_table`. With `evolve`, the bronze schema is
    first extended with all undeclared fields; otherwise new fields are dropped. `leftovers` is a
    predicate for existing rows that an interrupted load of these lines may have written.
    """
    ingest_cols = ingest_time_columns(now)
    if evolve:
        bronze_table.widen(
            infer_undeclared_field_types(lines_df, bronze_table.added_fields())
        )
    added_fields = bronze_table.added_fields()
    parsed_df = parse_lines(lines_df, added_fields).withColumns(
        {
            **ingest_cols,
            "_source_file": F.col("file_path"),
            "line_text": F.expr("if(parse_status = 'ok', NULL, line_text)"),
        }
    )

    def append_to_table(target: tuple[Table, DataFrame]) -> int:
        table, df = target
        if leftovers is None:
            return table.append(df).rows
        return table.append_missing(df, leftovers, fresh=ingest_cols).rows

    with cached(parsed_df):
        # Another ingestion job may be writing to the same partitions concurrently.
        bronze_table.make_folders(bronze_table.partitions_of(parsed_df))
        error_table.make_folders([(now.date().isoformat(),)])
        targets = [
            (bronze_table.with_fields(added_fields), parsed_df),
            (error_table, get_corrupt_lines(parsed_df)),
        ]
        return map_concurrently(bronze_table.spark, append_to_table, targets)[0]
