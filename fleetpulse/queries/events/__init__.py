"""Queries on silver events and their lineage from bronze."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.functions.measures import HEALTH_WEIGHTS
from fleetpulse.operators import lineage
from fleetpulse.queries.extract import AS_OF, Extract
from fleetpulse.schemas import REQUIRED_FIELDS


def dedupe_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated events with the number of valid deliveries of each."""
    telemetry_columns = [
        "firmware_version",
        "signal_strength_dbm",
        "throughput_mbps_down",
        "throughput_mbps_up",
    ]
    lineage_columns = ["_ingest_timestamp", "_source_file", "deliveries"]
    return Extract(spark, folder).silver(
        [*REQUIRED_FIELDS, *telemetry_columns, *lineage_columns]
    )


def event_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event's date, hour, signal bucket, throughput ratio and error count."""
    signal_columns = ["signal_strength_dbm", "signal_quality_bucket"]
    measure_columns = [
        "event_date",
        "event_hour",
        *signal_columns,
        "throughput_ratio",
        "error_count",
    ]
    return Extract(spark, folder).silver([*REQUIRED_FIELDS, *measure_columns])


def event_health_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event's health score and its four components."""
    return Extract(spark, folder).silver(
        [*REQUIRED_FIELDS, *HEALTH_WEIGHTS, "health_score"]
    )


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile bronze rows by processing outcome, per ingest date and tenant."""
    return lineage.reconcile(Extract(spark, folder).bronze(), AS_OF)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report event dates whose KPIs changed because of late-arriving rows."""
    return lineage.late_arrivals(Extract(spark, folder).bronze(), AS_OF)
