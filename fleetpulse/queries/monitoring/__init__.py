"""Dashboard queries for data freshness, coverage and devices that need attention."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import firmware, incidents, kpis, monitoring
from fleetpulse.operators.events import build_silver_events_where
from fleetpulse.operators.lineage import DateRange
from fleetpulse.operators.quality import filter_clean_rows
from fleetpulse.queries.extract import AS_OF, DAY_AGO, MONTH_AGO, WEEK_AGO, Extract
from fleetpulse.schemas import DEVICE_KEY

# Default tenant for single-tenant reports.
DEFAULT_TENANT = "isp_01"


def freshness_by_tenant(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize bronze ingestion per tenant over the last 24 hours."""
    return monitoring.freshness(Extract(spark, folder).bronze(since=DAY_AGO))


def ingest_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute bronze ingestion lag per tenant over the last 24 hours."""
    return monitoring.ingest_lag(Extract(spark, folder).bronze(since=DAY_AGO))


def tenant_freshness_sla(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each registered tenant's data meets its freshness SLA."""
    extract = Extract(spark, folder)
    return monitoring.freshness_sla(
        filter_clean_rows(extract.bronze(), AS_OF), extract.table("tenants"), AS_OF
    )


def tenant_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each tenant's share of the last hour's ingest volume to detect noisy neighbours."""
    return monitoring.tenant_share(
        Extract(spark, folder).ingested(after=AS_OF - timedelta(hours=1))
    )


def device_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report new and missing devices for each of the last seven days."""
    events = Extract(spark, folder).silver(
        [*DEVICE_KEY, "event_timestamp"], since=WEEK_AGO - timedelta(days=1)
    )
    return monitoring.device_coverage(
        events, DateRange(WEEK_AGO.date(), DAY_AGO.date())
    )


def signal_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each tenant's distribution of events by signal quality over the last seven days."""
    events = Extract(spark, folder).silver(
        ["tenant_id", "signal_quality_bucket"], since=WEEK_AGO
    )
    return monitoring.signal_distribution(events)


def worst_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tenant's 50 least healthy devices over the last seven days."""
    return monitoring.worst_devices(Extract(spark, folder).device_days(since=WEEK_AGO))


def sla_listing(
    spark: SparkSession, folder: str, tenant: str = DEFAULT_TENANT
) -> DataFrame:
    """Return one tenant's hourly SLA metrics over the last 30 days."""
    events = Extract(spark, folder).silver(kpis.SLA_COLUMNS, MONTH_AGO, tenant)
    return monitoring.number_sla_hours(kpis.tenant_sla_hourly(events))


def throughput_trend(
    spark: SparkSession, folder: str, tenant: str = DEFAULT_TENANT
) -> DataFrame:
    """Return one tenant's daily throughput and signal strength over the last 30 days."""
    events = Extract(spark, folder).silver(kpis.NETWORK_COLUMNS, MONTH_AGO, tenant)
    return kpis.network_performance_daily(events).select(
        "event_date", "active_devices", *kpis.THROUGHPUT_PERCENTILES, "avg_signal_dbm"
    )


def reboot_storms(spark: SparkSession, folder: str) -> DataFrame:
    """Find devices that rebooted more than three times on any of the last 30 days."""
    return monitoring.detect_reboot_storms(
        Extract(spark, folder).device_days(since=MONTH_AGO)
    )


def firmware_reboots(spark: SparkSession, folder: str) -> DataFrame:
    """Compute reboot rates per tenant and firmware version over the last 30 days to identify bad releases."""
    columns = ["tenant_id", "event_date", "firmware_version", "reboot_flag"]
    return firmware.compute_reboot_rates(
        Extract(spark, folder).silver(columns, MONTH_AGO)
    )


def throughput_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each device's daily download throughput with its trailing-week baseline."""
    return monitoring.detect_throughput_drops(Extract(spark, folder).device_days())


def error_code_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tenant's top ten error codes by number of affected devices."""
    bronze = Extract(spark, folder).bronze()
    columns = [*DEVICE_KEY, "error_codes"]
    return monitoring.top_error_codes(
        build_silver_events_where(bronze, AS_OF, "size(error_codes) > 0", columns)
    )


def ingest_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Detect gaps longer than three hours in each tenant's hourly bronze ingestion."""
    return monitoring.detect_ingest_gaps(Extract(spark, folder).bronze(), AS_OF)


def silent_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Find devices that have not reported for more than two days, for support follow-up."""
    columns = [*DEVICE_KEY, "event_timestamp", "firmware_version", "health_score"]
    return monitoring.find_silent_devices(Extract(spark, folder).silver(columns), AS_OF)


def sla_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Detect periods of consecutive hours in which fewer than half of a tenant's devices were healthy."""
    return monitoring.detect_sla_breaches(
        kpis.tenant_sla_hourly(Extract(spark, folder).silver(kpis.SLA_COLUMNS))
    )


def unflagged_restarts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect restarts that are evident from device uptime but not flagged by any event."""
    return incidents.detect_unflagged_restarts(
        Extract(spark, folder).silver(incidents.UPTIME_COLUMNS)
    )
