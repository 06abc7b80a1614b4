"""Streaming alerts, raised as readings arrive and updated by late data."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.clock import to_date_string
from fleetpulse.functions.measures import HEALTHY_SCORE
from fleetpulse.operators.events import enrich, build_stream_events
from fleetpulse.operators.incidents import EPISODE_GAP, merge_runs, storm_alerts
from fleetpulse.operators.quality import filter_clean_rows
from fleetpulse.schemas import DEVICE_KEY, DEVICE_EVENT_TIMES
from fleetpulse.sources.lake import Lake
from fleetpulse.sources.partitions import normalize_partitions
from fleetpulse.sources.scratch import materialized
from fleetpulse.streaming.runner import Flow, MicroBatch


def _select_reboot_timestamps(bronze: DataFrame, now: datetime) -> DataFrame:
    return build_stream_events(bronze.filter("reboot_flag"), now, [*DEVICE_EVENT_TIMES])


def _update_storm_alerts(lake: Lake, batch: MicroBatch) -> int:
    """Append a micro-batch's reboots and recompute alerts for the affected tenant-date partitions."""
    lake.reboot_instants.recover()
    lake.storm_alerts.recover()
    # A replay appends duplicate reboots, which is safe because alerts count only distinct ones.
    affected_partitions = lake.reboot_instants.append(
        batch.tagged(batch.rows.distinct())
    ).partitions
    alerts_df = storm_alerts(lake.reboot_instants.read(affected_partitions))
    return lake.storm_alerts.replace(batch.tagged(alerts_df), ()).rows


# One alert per device per day, first raised by the micro-batch containing the fourth reboot.
STORM_ALERTS = Flow(
    "stream_storm_alerts", _update_storm_alerts, _select_reboot_timestamps
)


def _filter_unhealthy_readings(bronze: DataFrame, now: datetime) -> DataFrame:
    scored_df = enrich(
        filter_clean_rows(bronze, now), now, [*DEVICE_EVENT_TIMES, "health_score"]
    )
    return scored_df.filter(f"health_score < {HEALTHY_SCORE}")


def _update_degraded_runs(lake: Lake, batch: MicroBatch) -> int:
    """Merge a micro-batch's unhealthy readings into existing runs within `EPISODE_GAP` of them.

    Runs are partitioned by date range and tenant, so candidates are found without reading any rows.
    """
    runs_table = lake.degraded_runs
    instants_table = lake.unhealthy_instants
    runs_table.recover()
    instants_table.recover()
    boundary_dates = F.array(
        *(to_date_string(f"event_timestamp {sign} {EPISODE_GAP}") for sign in "-+")
    )
    partitions = instants_table.partitions_of(
        batch.rows.select(F.explode(boundary_dates).alias("event_date"), "tenant_id")
    )
    if not partitions:
        return 0

    previous_df = instants_table.read(partitions).filter(f"_batch_id < {batch.id}")
    readings_df = (
        batch.rows.groupBy(*DEVICE_EVENT_TIMES)
        .agg(F.min("health_score").alias("min_health_score"))
        .join(previous_df, [*DEVICE_EVENT_TIMES], "left")
        .selectExpr("* EXCEPT (_batch_id)", "_batch_id IS NULL AS is_new")
    )
    normalized_partitions = normalize_partitions(partitions)
    affected_partitions = {
        (start_date, end_date, run_tenant)
        for start_date, end_date, run_tenant in runs_table.partitions()
        if any(
            start_date <= day <= end_date and tenant == run_tenant
            for day, tenant in normalized_partitions
        )
    }
    existing_df = runs_table.read(affected_partitions)
    with materialized(readings_df, "readings") as readings_df:
        if not batch.is_applied_to(existing_df):
            new_runs_df = readings_df.selectExpr(
                *DEVICE_KEY,
                "event_timestamp AS episode_start",
                "event_timestamp AS episode_end",
                "bigint(is_new) AS reading_count",
                "min_health_score",
            )
            merged_df = merge_runs(
                new_runs_df.unionByName(existing_df.select(*new_runs_df.columns))
            ).withColumns(
                {
                    "start_date": to_date_string("episode_start"),
                    "end_date": to_date_string("episode_end"),
                }
            )
            runs_table.rewrite(batch.tagged(merged_df), affected_partitions)
        return batch.append(instants_table, readings_df.filter("is_new")).rows


# All runs of unhealthy readings; `incidents.filter_reportable_episodes` selects the long ones.
DEGRADED_RUNS = Flow(
    "stream_degraded_devices",
    _update_degraded_runs,
    _filter_unhealthy_readings,
    ("degraded_runs",),
)
