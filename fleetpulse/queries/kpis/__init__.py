"""Gold-layer KPI queries."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import kpis, sketches
from fleetpulse.plans.gold import store_sketches
from fleetpulse.queries.extract import DAY_AGO, Extract


def device_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily health metrics per device."""
    return Extract(spark, folder).device_days()


def device_health_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly health metrics per device."""
    return kpis.device_health_weekly(Extract(spark, folder).silver(kpis.HEALTH_COLUMNS))


def tenant_sla_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of reporting devices that were healthy, per tenant and hour."""
    return kpis.tenant_sla_hourly(Extract(spark, folder).silver(kpis.SLA_COLUMNS))


def reboot_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return all reboot events."""
    return Extract(spark, folder).reboots()


def network_performance_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each tenant's daily throughput and signal distribution."""
    return kpis.network_performance_daily(
        Extract(spark, folder).silver(kpis.NETWORK_COLUMNS)
    )


def network_performance_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly device counts and throughput percentiles using only the stored daily sketches."""
    extract = Extract(spark, folder)
    lake = extract.new_lake()
    store_sketches(lake, extract.silver(sketches.EVENT_COLUMNS))
    return sketches.network_performance_weekly(lake.network_sketches.read())


def throughput_p95_last_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each tenant's p95 download throughput over the last 24 hours."""
    events = Extract(spark, folder).silver(
        ["tenant_id", "throughput_mbps_down"], since=DAY_AGO
    )
    return kpis.throughput_p95(events)
