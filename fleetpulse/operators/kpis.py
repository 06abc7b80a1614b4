"""Gold KPIs computed from silver events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.clock import week_start
from fleetpulse.functions.measures import HEALTHY_SCORE
from fleetpulse.functions.stats import percent, percentiles
from fleetpulse.schemas import DEVICE_KEY, NETWORK_PERFORMANCE_DAILY, REBOOT_EVENTS

HOUR = ("tenant_id", "event_date", "event_hour")
THROUGHPUT_PERCENTILES = {
    "throughput_down_p50_mbps": 0.5,
    "throughput_down_p95_mbps": 0.95,
    "throughput_down_p99_mbps": 0.99,
}

# The silver columns that each KPI reads.
HEALTH_COLUMNS = (
    *DEVICE_KEY,
    "event_date",
    "health_score",
    "signal_strength_dbm",
    "signal_quality_bucket",
    "throughput_mbps_down",
    "throughput_mbps_up",
    "connected_clients",
    "reboot_flag",
    "error_count",
)
SLA_COLUMNS = (*HOUR, "device_id", "health_score")
REBOOT_COLUMNS = (*REBOOT_EVENTS, "reboot_flag")
NETWORK_COLUMNS = (
    *DEVICE_KEY,
    "event_date",
    "throughput_mbps_down",
    "signal_strength_dbm",
    "signal_quality_bucket",
)


def _count_signal_bucket(bucket: str) -> Column:
    in_bucket = F.col("signal_quality_bucket") == bucket
    return F.count_if(in_bucket).alias(f"{bucket.lower()}_signal_events")


def _health_aggregates() -> list[Column]:
    return [
        F.count("*").alias("event_count"),
        *(
            F.expr(f"{stat}(health_score) AS {stat}_health_score")
            for stat in ("avg", "min", "max")
        ),
        F.expr("avg(signal_strength_dbm) AS avg_signal_dbm"),
        F.expr("avg(throughput_mbps_down) AS avg_throughput_down_mbps"),
    ]


def _fault_aggregates() -> list[Column]:
    return [
        F.expr("count_if(reboot_flag) AS reboot_count"),
        F.expr("sum(error_count) AS total_errors"),
    ]


def device_health_daily(events: DataFrame) -> DataFrame:
    """Aggregate health, signal, throughput, clients and faults per device and day."""
    return events.groupBy(*DEVICE_KEY, "event_date").agg(
        *_health_aggregates(),
        F.expr("avg(throughput_mbps_up) AS avg_throughput_up_mbps"),
        F.expr("avg(connected_clients) AS avg_connected_clients"),
        F.expr("max(connected_clients) AS peak_connected_clients"),
        *_fault_aggregates(),
        *map(_count_signal_bucket, ("POOR", "UNUSABLE")),
    )


def device_health_weekly(events: DataFrame) -> DataFrame:
    """Aggregate health and faults per device and week (starting Monday). Averages are over events, not days."""
    # A weekday bitmask counts distinct days without a second shuffle.
    active_days = F.expr(
        "bit_count(bit_or(shiftleft(1, weekday(event_date)))) AS active_days"
    )
    return events.groupBy(
        *DEVICE_KEY, week_start("event_date").alias("week_start")
    ).agg(active_days, *_health_aggregates(), *_fault_aggregates())


def service_level(
    device_hours: DataFrame, is_healthy: Column, *measures: Column
) -> DataFrame:
    """Compute each tenant's hourly percentage of healthy devices from one row per device and hour."""
    return (
        device_hours.groupBy(*HOUR)
        .agg(
            F.count("*").alias("active_devices"),
            F.count_if(is_healthy).alias("healthy_devices"),
            *measures,
        )
        .withColumn(
            "healthy_device_pct",
            F.round(percent("healthy_devices", "active_devices"), 2),
        )
    )


def tenant_sla_hourly(events: DataFrame) -> DataFrame:
    """Compute the hourly service level from health scores, weighting all devices equally."""
    # Scores have two decimals. Average whole hundredths so float error cannot make a mean of exactly 70 unhealthy.
    device_hours = events.groupBy(*HOUR, "device_id").agg(
        F.expr("avg(rint(health_score * 100)) / 100 AS score")
    )
    is_healthy = F.col("score") >= HEALTHY_SCORE
    return service_level(
        device_hours, is_healthy, F.avg("score").alias("avg_tenant_health_score")
    )


def reboot_events(events: DataFrame) -> DataFrame:
    """Return one row per reboot, with the device attributes reported in the event."""
    return events.filter("reboot_flag").select(*REBOOT_EVENTS)


def network_performance_daily(
    events: DataFrame, device_days: DataFrame | None = None
) -> DataFrame:
    """Compute throughput and signal distributions per tenant and day.

    Pass the `device_health_daily` result for the same events as `device_days` to scan them only once.
    """
    keys = ["tenant_id", "event_date"]
    distribution = events.groupBy(*keys).agg(
        *percentiles("throughput_mbps_down", THROUGHPUT_PERCENTILES),
        *percentiles("signal_strength_dbm", {"signal_dbm_p05": 0.05}),
        F.expr("avg(signal_strength_dbm) AS avg_signal_dbm"),
        *map(_count_signal_bucket, ("EXCELLENT", "POOR")),
    )
    # Count devices separately: a distinct count above would shuffle two percentile sketches per device.
    if device_days is None:
        device_counts = events.groupBy(*keys).agg(
            F.count_distinct("device_id").alias("active_devices")
        )
    else:
        device_counts = device_days.groupBy(*keys).agg(
            F.count("device_id").alias("active_devices")
        )
    return distribution.join(device_counts, keys).select(*NETWORK_PERFORMANCE_DAILY)


def throughput_p95(events: DataFrame) -> DataFrame:
    """Compute the 95th percentile of download throughput per tenant."""
    return events.groupBy("tenant_id").agg(
        F.count("*").alias("event_count"),
        F.count("throughput_mbps_down").alias("value_count"),
        *percentiles("throughput_mbps_down", {"throughput_down_p95_mbps": 0.95}),
    )
