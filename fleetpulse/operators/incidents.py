"""Detect incidents over time: reboot storms, degraded episodes and correlated reboots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.clock import time_bucket
from fleetpulse.operators.graph import connected_components
from fleetpulse.operators.joins import skew_safe_join
from fleetpulse.operators.monitoring import REBOOT_STORM_THRESHOLD
from fleetpulse.operators.timeline import with_running_aggregates
from fleetpulse.schemas import (
    DEVICE_KEY,
    DEVICE_EVENT_TIMES,
    EPISODES,
    REBOOT_STORM_ALERTS,
)
from fleetpulse.sources.scratch import materialize

# Unhealthy readings at most this far apart form a run; a run with enough readings is an episode.
EPISODE_GAP_SECONDS = 300
EPISODE_GAP = f"INTERVAL {EPISODE_GAP_SECONDS} SECONDS"
EPISODE_MIN_READINGS = 3
# The event columns that `detect_unflagged_restarts` reads.
UPTIME_COLUMNS = (*DEVICE_KEY, "event_timestamp", "uptime_seconds", "reboot_flag")


def storm_alerts(reboots: DataFrame) -> DataFrame:
    """Return one row per device and day with a reboot storm. Reboots with the same timestamp count once."""
    keys = [*DEVICE_KEY, "event_date"]
    distinct_reboots = reboots.select(*DEVICE_EVENT_TIMES).distinct()
    daily_totals = distinct_reboots.groupBy(*keys).agg(
        F.count("*").alias("reboot_count"),
        F.min("event_timestamp").alias("first_reboot_at"),
        F.max("event_timestamp").alias("last_reboot_at"),
    )
    # Filtering on one rank lets each task shuffle only its first few reboots per device and day.
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("event_timestamp"))
    storm_starts = (
        distinct_reboots.withColumn("place", rank)
        .filter(F.col("place") == REBOOT_STORM_THRESHOLD + 1)
        .selectExpr(*keys, "event_timestamp AS storm_at")
    )
    return daily_totals.join(storm_starts, keys).select(*REBOOT_STORM_ALERTS)


def detect_unflagged_restarts(events: DataFrame) -> DataFrame:
    """Detect restarts with no `reboot_flag` set, which the reboot KPIs miss.

    A device has restarted when its uptime is shorter than the time since its previous reading.
    """
    readings = events.groupBy("event_timestamp", *DEVICE_KEY).agg(
        F.expr(
            "min(uptime_seconds) FILTER (WHERE uptime_seconds >= 0) AS uptime_seconds"
        ),
        F.expr("bool_or(reboot_flag) IS TRUE AS flagged"),
    )
    lag_agg = {"previous_reading_at": (F.max, F.col("event_timestamp"))}
    return (
        with_running_aggregates(
            readings, DEVICE_KEY, "event_timestamp", lag_agg, inclusive=False
        )
        .filter(
            "NOT flagged AND uptime_seconds < bigint(event_timestamp - previous_reading_at)"
        )
        .selectExpr(
            *DEVICE_KEY,
            "previous_reading_at",
            "event_timestamp - INTERVAL 1 SECOND * uptime_seconds AS restarted_at",
            "event_timestamp AS noticed_at",
        )
    )


def _aggregate_runs(runs: DataFrame, *keys) -> DataFrame:
    return (
        runs.groupBy(*DEVICE_KEY, *keys)
        .agg(
            F.min("episode_start").alias("episode_start"),
            F.max("episode_end").alias("episode_end"),
            F.sum("reading_count").alias("reading_count"),
            F.min("min_health_score").alias("min_health_score"),
        )
        .select(*EPISODES)
    )


def merge_runs(runs: DataFrame) -> DataFrame:
    """Merge each device's runs that overlap or are at most `EPISODE_GAP` apart.

    A single reading also counts as a run. Runs that start in the same gap-sized time bucket always
    merge, so they are pre-aggregated. This limits the window's input to 288 rows per device and day,
    regardless of event volume.
    """
    bucketed = _aggregate_runs(runs, time_bucket("episode_start", EPISODE_GAP_SECONDS))
    window = Window.partitionBy(*DEVICE_KEY).orderBy("episode_start")
    max_previous_end = F.max("episode_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_run = F.col("episode_start") > max_previous_end + F.expr(EPISODE_GAP)
    sessionized = bucketed.withColumn("after_gap", is_new_run).withColumn(
        "run", F.count_if("after_gap").over(window)
    )
    return _aggregate_runs(sessionized, "run")


def filter_reportable_episodes(runs: DataFrame) -> DataFrame:
    """Keep the runs with at least `EPISODE_MIN_READINGS` readings."""
    return runs.filter(F.col("reading_count") >= EPISODE_MIN_READINGS).select(*EPISODES)


def find_co_reboot_groups(reboots: DataFrame) -> DataFrame:
    """Group each tenant's devices that rebooted in the same minute and region, directly or transitively.

    The devices in each bucket are linked to a single hub device to avoid pairwise edges.
    """
    bucket_keys = ["tenant_id", "geo_region", "minute"]
    reboot_counts = materialize(
        reboots.withColumn("minute", time_bucket("event_timestamp", 60))
        .groupBy(*bucket_keys, F.struct(*DEVICE_KEY).alias("node"))
        .agg(F.count("*").alias("reboots")),
        "reboots",
    )
    hubs = (
        reboot_counts.groupBy(*bucket_keys)
        .agg(F.min("node").alias("other"), F.count("*").alias("devices"))
        .filter("devices > 1")
    )
    components = connected_components(
        skew_safe_join(reboot_counts, hubs, bucket_keys).select("node", "other")
    )
    members = (
        reboot_counts.groupBy("node")
        .agg(F.sum("reboots").alias("reboot_count"))
        .join(components, "node", "left")
        .selectExpr("node.*", "coalesce(component, node) AS component", "reboot_count")
    )
    groups = members.groupBy("component").agg(
        F.min("device_id").alias("group_id"), F.count("*").alias("group_size")
    )
    joined = skew_safe_join(members, groups, ["component"])
    return joined.select(*DEVICE_KEY, "group_id", "group_size", "reboot_count")
