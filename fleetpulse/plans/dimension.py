"""Dimension job: merge the latest device attributes into the SCD Type 2 dimension table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.clock import (
    ONE_MICROSECOND,
    to_date_string,
    timestamp_literal,
)
from fleetpulse.operators import dimension
from fleetpulse.operators.events import deduplicate_deliveries
from fleetpulse.operators.joins import skew_safe_join
from fleetpulse.operators.lineage import DateRange
from fleetpulse.operators.quality import filter_clean_rows
from fleetpulse.schemas import DEVICE_KEY
from fleetpulse.sources.lake import Lake
from fleetpulse.sources.partitions import Partition
from fleetpulse.sources.scratch import materialized

LAYER = "device_dim"


def merge_devices(lake: Lake, events_df: DataFrame) -> int:
    """Merge silver events into the dimension, and return the number of devices changed."""
    with materialized(
        dimension.get_latest_versions(events_df), "versions"
    ) as source_df:
        return _merge(lake, source_df)


def _get_partitions_and_device_count(devices: DataFrame) -> tuple[set[Partition], int]:
    """Return the dimension partitions containing these devices, and the device count."""
    counts_by_tenant = dict(devices.groupBy("tenant_id").count().collect())
    return {(tenant,) for tenant in counts_by_tenant}, sum(counts_by_tenant.values())


def _merge(lake: Lake, source_df: DataFrame, batch_id: str | None = None) -> int:
    """Close old versions and insert new ones in one rewrite, limited to tenant partitions with changes."""
    table = lake.device_dim
    with lake.ledger.attempt(LAYER, batch_id) as attempt:
        table.recover()
        existing_df = table.read()
        with materialized(
            dimension.detect_changes(existing_df, source_df), "changes"
        ) as changes_df:
            affected_partitions, attempt.row_count = _get_partitions_and_device_count(
                changes_df
            )
            if affected_partitions:
                merged_df = dimension.apply_changes(
                    existing_df.filter(table.within(affected_partitions)), changes_df
                )
                table.rewrite(merged_df, affected_partitions)
    return attempt.row_count


def run_nightly_merges(
    lake: Lake, date_range: DateRange, now: datetime, bronze: DataFrame | None = None
) -> int:
    """Run one merge per ingest day in `date_range`, in order, skipping completed batches.

    Each batch covers rows ingested after one midnight, up to and including the next. Bronze is
    read and deduplicated once for all batches; only the merges, which are small, run sequentially.
    """
    if date_range.end > now:
        raise ValueError(f"{date_range.last} is not over yet")
    pending_batches = {f"night after {day}": day for day in date_range.days()}
    successful_runs_df = lake.ledger.successes(LAYER).filter(
        F.col("batch_id").isin(*pending_batches)
    )
    for completed_run in successful_runs_df.select("batch_id").distinct().collect():
        del pending_batches[completed_run.batch_id]
    if not pending_batches:
        return 0

    first_day = min(pending_batches.values())
    if bronze is None:
        bronze = lake.bronze.read_from(first_day)
    ingest_ts = F.col("_ingest_timestamp")
    in_pending_range = (
        ingest_ts > timestamp_literal(datetime.fromisoformat(first_day))
    ) & (ingest_ts <= timestamp_literal(date_range.end))
    clean_df = filter_clean_rows(bronze.filter(in_pending_range), now).withColumn(
        "day", to_date_string(f"_ingest_timestamp - {ONE_MICROSECOND}")
    )
    events_df = deduplicate_deliveries(
        clean_df, dimension.EVENT_COLUMNS, within=["day"]
    )
    versions_df = dimension.get_latest_versions(
        events_df, within=["day"]
    ).sortWithinPartitions("day")
    with materialized(versions_df, "versions") as source_df:
        return sum(
            _merge(lake, source_df.filter(F.col("day") == day), batch_id)
            for batch_id, day in pending_batches.items()
        )


def repair_dimension(lake: Lake) -> int:
    """Rebuild inconsistent version histories, and return the number of devices repaired.

    A history that only lacks an open version is left for the next merge, since reopening it would
    change point-in-time lookups for past events.
    """
    table = lake.device_dim
    with lake.ledger.attempt("device_dim_repair") as attempt:
        table.recover()
        violations_df = dimension.audit(table.read()).filter(
            "open_rows > 1 OR inverted_rows + overlapping_rows > 0"
        )
        with materialized(
            violations_df.select(*DEVICE_KEY), "broken"
        ) as invalid_devices_df:
            affected_partitions, attempt.row_count = _get_partitions_and_device_count(
                invalid_devices_df
            )
            if affected_partitions:
                existing_df = table.read(affected_partitions)
                valid_df, invalid_df = (
                    skew_safe_join(existing_df, invalid_devices_df, DEVICE_KEY, how)
                    for how in ("anti", "semi")
                )
                table.rewrite(
                    valid_df.unionByName(dimension.repair_version_history(invalid_df)),
                    affected_partitions,
                )
    return attempt.row_count
