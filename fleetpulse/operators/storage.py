"""Storage reports built from a listing with one row per data file. The files are never accessed."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.clock import timestamp_literal, timestamp_literal_sql
from fleetpulse.schemas import TABLE_SIZES

MIB, GIB = 2**20, 2**30
SMALL_FILE_BYTES = 64 * MIB
TARGET_FILE_BYTES = 128 * MIB
SUPERSEDED_RETENTION_HOURS = 168


def _past_retention_predicate(now: datetime, retention_hours: int) -> str:
    return (
        f"removed_at < {timestamp_literal_sql(now - timedelta(hours=retention_hours))}"
    )


def find_reclaimable_files(
    listing_df: DataFrame,
    now: datetime,
    retention_hours: int = SUPERSEDED_RETENTION_HOURS,
) -> DataFrame:
    """Return the files that were superseded more than `retention_hours` ago."""
    return listing_df.filter(_past_retention_predicate(now, retention_hours))


def table_sizes(
    listing_df: DataFrame,
    now: datetime,
    retention_hours: int = SUPERSEDED_RETENTION_HOURS,
) -> DataFrame:
    """Summarize each table's live files and the bytes held by superseded files past retention."""
    live_filter = "FILTER (WHERE removed_at IS NULL)"
    expired_filter = f"FILTER (WHERE {_past_retention_predicate(now, retention_hours)})"
    return (
        listing_df.groupBy("table_name")
        .agg(
            F.expr(f"count(*) {live_filter} AS num_files"),
            F.expr(f"coalesce(sum(size_bytes) {live_filter}, 0) AS size_bytes"),
            F.expr(f"max(modified_at) {live_filter} AS last_modified"),
            F.expr(
                f"coalesce(sum(size_bytes) {expired_filter}, 0) AS reclaimable_bytes"
            ),
        )
        .withColumns(
            {
                "size_gb": F.round(F.col("size_bytes") / GIB, 3),
                "observed_at": timestamp_literal(now),
            }
        )
        .select(*TABLE_SIZES)
    )


def find_compaction_candidates(listing_df: DataFrame) -> DataFrame:
    """Return partitions with two or more small files, and the number of files to compact those into."""
    small_file_filter = f"FILTER (WHERE size_bytes < {SMALL_FILE_BYTES})"
    return (
        listing_df.filter("removed_at IS NULL")
        .groupBy("table_name", "partition_date", "tenant_id")
        .agg(
            F.count("*").alias("live_files"),
            F.expr(f"count(*) {small_file_filter} AS small_files"),
            F.expr(f"sum(size_bytes) {small_file_filter} AS small_bytes"),
        )
        .filter("small_files >= 2")
        .withColumn(
            "target_files",
            F.expr(f"greatest(ceil(small_bytes / {TARGET_FILE_BYTES}), 1)"),
        )
        .withColumn("files_saved", F.expr("small_files - target_files"))
    )
