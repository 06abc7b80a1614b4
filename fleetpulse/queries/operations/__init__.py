"""Operational queries for the batch ledger, storage, retention, erasure and access control."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.functions.clock import timestamp_literal
from fleetpulse.operators import governance, ledger, monitoring, storage
from fleetpulse.operators.kpis import device_health_daily
from fleetpulse.operators.layout import as_is
from fleetpulse.operators.quality import quarantined_rows
from fleetpulse.plans.removal import run_erasure, run_retention
from fleetpulse.queries.extract import AS_OF, Extract
from fleetpulse.schemas import DEVICE_KEY


def batch_ledger_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Write a copy of the ledger, merge job outcomes into its running attempts, and return it."""
    extract = Extract(spark, folder)
    ledger_table = extract.new_lake().ledger
    ledger_table.record(extract.table("batch_control"))
    ledger_table.apply_outcomes(extract.table("batch_outcomes"))
    return ledger_table.read()


def batch_ledger_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the processing status of each batch."""
    return ledger.batch_status(Extract(spark, folder).table("batch_control"))


def layer_run_health(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize failures, stuck runs and staleness per layer and tenant."""
    return ledger.run_health(Extract(spark, folder).table("batch_control"), AS_OF)


def unprocessed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the landing files not yet ingested into bronze."""
    extract = Extract(spark, folder)
    return ledger.find_unprocessed_files(
        extract.lines(), extract.table("batch_control")
    )


def silver_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the bronze rows not yet processed into silver, per tenant."""
    extract = Extract(spark, folder)
    return ledger.silver_backlog(extract.bronze(), extract.table("batch_control"))


def silver_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute bronze-to-silver latency per tenant and day, using run times from the ledger."""
    extract = Extract(spark, folder)
    events = extract.silver(["tenant_id", "event_timestamp", "_source_ingest_ts"])
    events_with_times = ledger.with_processing_times(
        events, extract.bronze(), extract.table("batch_control")
    )
    return monitoring.silver_lag(events_with_times)


def file_size_report(spark: SparkSession, folder: str) -> DataFrame:
    """Append the size of each table in the file listing to the metrics table, and return its rows."""
    extract = Extract(spark, folder)
    metrics = extract.new_lake().table_sizes
    metrics.append(storage.table_sizes(extract.table("table_files"), AS_OF))
    return metrics.read()


def compaction_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the partitions in the file listing that are candidates for compaction."""
    return storage.find_compaction_candidates(
        Extract(spark, folder).table("table_files")
    )


def retention_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Write bronze and quarantine, purge rows past their retention period, and return the audit report."""
    extract = Extract(spark, folder)
    lake = extract.new_lake()
    bronze = extract.bronze()
    lake.load(bronze=bronze, quarantine=quarantined_rows(bronze, AS_OF))
    return run_retention(lake, extract.table("tenants"), AS_OF)


def erasure_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Write five tables, apply the erasure requests to them, and return the audit report."""
    extract = Extract(spark, folder)
    lake = extract.new_lake()
    bronze = extract.bronze()
    with extract.silver_to_store() as events:
        lake.silver.append(events, as_is)
    lake.load(
        bronze=bronze,
        quarantine=quarantined_rows(bronze, AS_OF),
        device_dim=extract.table("device_dim"),
        device_health_daily=device_health_daily(lake.silver.read()).withColumn(
            "_processed_timestamp", timestamp_literal(AS_OF)
        ),
    )
    return run_erasure(lake, extract.table("erasure_requests"))


def tenant_row_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the silver rows visible to each reader group."""
    extract = Extract(spark, folder)
    events = extract.silver([*DEVICE_KEY, "event_timestamp"])
    return governance.summarize_visibility(events, extract.table("tenant_grants"))
