"""Streaming gold tables. A micro-batch's cost scales with the tenant-date partitions it affects."""

from datetime import datetime

from pyspark.sql import DataFrame

from fleetpulse.operators import kpis, rollups
from fleetpulse.operators.events import build_stream_events
from fleetpulse.sources.lake import Lake
from fleetpulse.sources.partitions import Partition
from fleetpulse.sources.table import Table
from fleetpulse.streaming.runner import Flow, MicroBatch


def _merge_into_rollup(
    table: Table, rollup: rollups.Rollup, batch: MicroBatch, partitions: set[Partition]
) -> int:
    """Merge a micro-batch into a rollup table. The rewrite is all-or-nothing, so replays are detectable."""
    table.recover()
    existing_df = table.read(partitions)
    if not partitions or batch.is_applied_to(existing_df):
        return 0
    return table.rewrite(
        batch.tagged(rollup.combine(batch.rows, existing_df)), partitions
    ).rows


def _build_rollup_flow(name: str, table_name: str, rollup: rollups.Rollup) -> Flow:
    def write_batch(lake: Lake, batch: MicroBatch) -> int:
        table = lake.table(table_name)
        return _merge_into_rollup(table, rollup, batch, table.partitions_of(batch.rows))

    def prepare(bronze: DataFrame, now: datetime) -> DataFrame:
        return rollup.addends(build_stream_events(bronze, now))

    return Flow(name, write_batch, prepare, (table_name,))


# The daily device rollup and the five-minute KPIs. Late-arriving rows update past windows.
DEVICE_DAYS = _build_rollup_flow(
    "stream_device_days", "stream_device_days", rollups.DEVICE_DAILY_ROLLUP
)
DEVICE_WINDOWS = _build_rollup_flow(
    "stream_device_windows", "device_kpis_5min", rollups.DEVICE_WINDOW_ROLLUP
)


def _prepare_hourly_signals(bronze: DataFrame, now: datetime) -> DataFrame:
    return rollups.DEVICE_HOURLY_ROLLUP.addends(build_stream_events(bronze, now))


def _update_service_level(lake: Lake, batch: MicroBatch) -> int:
    """Merge a micro-batch into the hourly device signal rollup and recompute healthy device counts."""
    sla_table = lake.stream_sla_hourly
    hourly_table = lake.stream_device_hours
    affected_partitions = sla_table.partitions_of(batch.rows)
    _merge_into_rollup(
        hourly_table, rollups.DEVICE_HOURLY_ROLLUP, batch, affected_partitions
    )
    sla_table.recover()
    sla_df = rollups.signal_sla_hourly(hourly_table.read(affected_partitions))
    return sla_table.replace(batch.tagged(sla_df), affected_partitions).rows


SERVICE_LEVEL = Flow(
    "stream_service_level",
    _update_service_level,
    _prepare_hourly_signals,
    ("stream_device_hours",),
)


def _select_reboot_events(bronze: DataFrame, now: datetime) -> DataFrame:
    return kpis.reboot_events(build_stream_events(bronze, now, kpis.REBOOT_COLUMNS))


def _append_reboots(lake: Lake, batch: MicroBatch) -> int:
    return batch.append(lake.stream_reboot_events, batch.rows).rows


REBOOTS = Flow(
    "stream_reboots", _append_reboots, _select_reboot_events, ("stream_reboot_events",)
)
