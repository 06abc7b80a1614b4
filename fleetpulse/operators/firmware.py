"""Track firmware rollouts across the fleet and measure their impact."""

from datetime import datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.clock import ONE_MICROSECOND, timestamp_literal_sql
from fleetpulse.functions.stats import percent
from fleetpulse.operators.joins import skew_safe_join
from fleetpulse.operators.lineage import DateRange
from fleetpulse.operators.timeline import as_of_join, with_running_aggregates
from fleetpulse.schemas import DEVICE_KEY
from fleetpulse.sources.scratch import materialize

IMPACT_HOURS = 72


def compute_rollout(dimension: DataFrame, dates: DateRange) -> DataFrame:
    """Count each tenant's devices by firmware version as of 00:00 on each date."""
    first_day = (
        f"greatest(date(valid_from - {ONE_MICROSECOND}) + 1, DATE '{dates.first}')"
    )
    last_day = f"least(date(valid_to - {ONE_MICROSECOND}), DATE '{dates.last}')"
    keys = ["snapshot_date", "tenant_id"]
    version_counts = (
        dimension.filter(
            f"valid_from <= {timestamp_literal_sql(datetime.combine(dates.last, time()))}"
        )
        .selectExpr("*", f"{first_day} AS first_day", f"{last_day} AS last_day")
        .filter("first_day <= last_day")
        .withColumn("snapshot", F.explode(F.sequence("first_day", "last_day")))
        .groupBy("device_id", "tenant_id", "snapshot")
        .agg(F.max(F.struct("valid_from", "firmware_version")).alias("newest"))
        .selectExpr(
            "string(snapshot) AS snapshot_date", "tenant_id", "newest.firmware_version"
        )
        .groupBy(*keys, "firmware_version")
        .agg(F.count("*").alias("device_count"))
    )
    fleet_sizes = version_counts.groupBy(*keys).agg(
        F.sum("device_count").alias("fleet")
    )
    return skew_safe_join(version_counts, fleet_sizes, keys).select(
        *version_counts.columns, percent("device_count", "fleet").alias("fleet_pct")
    )


def compute_reboot_rates(events: DataFrame) -> DataFrame:
    """Compute reboot rates per tenant and reported firmware, omitting versions with no reboots."""
    return (
        events.groupBy("tenant_id", "firmware_version")
        .agg(
            F.count_if("reboot_flag").alias("reboot_count"),
            F.count("*").alias("event_count"),
        )
        .filter("reboot_count > 0")
        .withColumn(
            "reboots_per_1000_events", F.expr("1000D * reboot_count / event_count")
        )
    )


def changes(dimension: DataFrame) -> DataFrame:
    """Return each device's transitions between non-null firmware versions."""
    versions = dimension.groupBy(*DEVICE_KEY, "valid_from").agg(
        F.max("firmware_version").alias("firmware")
    )
    lag_agg = {"previous": (F.max, F.struct("valid_from", "firmware"))}
    return (
        with_running_aggregates(
            versions, DEVICE_KEY, "valid_from", lag_agg, inclusive=False
        )
        .filter("previous.firmware != firmware")
        .selectExpr(
            *DEVICE_KEY,
            "valid_from AS changed_at",
            "previous.firmware AS from_firmware",
            "firmware AS to_firmware",
        )
    )


def compute_change_impact(
    events: DataFrame,
    dimension: DataFrame,
    hours: int = IMPACT_HOURS,
    since: datetime = datetime.min,
) -> DataFrame:
    """Compare health and reboots of the same devices in the `hours` before and after a firmware change.

    Windows of successive changes overlap, so joining events to each window would duplicate them.
    Events are instead aggregated once between adjacent window boundaries. A window's total is then
    the running total at its end minus the running total at its start.
    """
    duration = f"INTERVAL {hours:d} HOURS"
    recent_changes = changes(dimension).filter(
        f"changed_at >= {timestamp_literal_sql(since)}"
    )
    boundaries = materialize(recent_changes, "firmware-changes").selectExpr(
        "*",
        f"stack(3, changed_at - {duration}, -1, 0, changed_at, 1, -1, changed_at + {duration}, 0, 1)"
        " AS (edge, sign_before, sign_after)",
    )
    distinct_boundaries = boundaries.select(*DEVICE_KEY, "edge").distinct()
    segment_totals = (
        as_of_join(events, distinct_boundaries, DEVICE_KEY, "event_timestamp", "edge")
        .filter("edge IS NOT NULL")
        # Offset each segment so that the running total at a boundary covers only earlier events.
        .groupBy(*DEVICE_KEY, F.expr(f"edge + {ONE_MICROSECOND} AS edge"))
        .agg(
            F.count("*").alias("events"),
            F.count_if("reboot_flag").alias("reboots"),
            # Use decimals because subtracting large running sums of doubles would lose precision.
            F.sum(F.col("health_score").try_cast("decimal(24, 2)")).alias("health"),
        )
    )
    measures = ("events", "reboots", "health")
    timeline = boundaries.unionByName(segment_totals, allowMissingColumns=True)
    totals = with_running_aggregates(
        timeline, DEVICE_KEY, "edge", {name: (F.sum, F.col(name)) for name in measures}
    )
    periods = ("before", "after")
    return (
        totals.filter("changed_at IS NOT NULL")
        .groupBy(*DEVICE_KEY, "changed_at", "from_firmware", "to_firmware")
        .agg(
            *(
                F.expr(f"sum(sign_{p} * {m}) AS {m}_{p}")
                for m in measures
                for p in periods
            )
        )
        .filter("events_before > 0 AND events_after > 0")
        .groupBy("from_firmware", "to_firmware")
        .agg(
            F.count("*").alias("change_count"),
            *(
                F.expr(f"sum({m}_{p}) AS {m}_{p}")
                for m in ("events", "reboots")
                for p in periods
            ),
            *(
                F.expr(f"avg(double(health_{p}) / events_{p}) AS avg_health_{p}")
                for p in periods
            ),
        )
    )
