"""Queries over the batch ledger, which has one row per batch attempt."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.clock import epoch_micros, timestamp_literal
from fleetpulse.operators.joins import skew_safe_join
from fleetpulse.operators.timeline import as_of_join, with_running_aggregates
from fleetpulse.schemas import LEDGER
from fleetpulse.sources.scratch import materialize

STARTED = "STARTED"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
BATCH_KEY = ("batch_id", "layer")
MAX_MESSAGE_LENGTH = 1000
STUCK_AFTER = timedelta(hours=1)
STALE_AFTER = timedelta(days=1)

_SUCCESS_FILTER = f"FILTER (WHERE status = '{SUCCESS}')"


def close_running_attempts(ledger: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return updated ledger rows for running attempts that have a completion report.

    Each attempt is matched to the first report for its batch since it started. Ties prefer a success.
    """
    completion_reports = (
        outcomes.filter(F.col("status").isin(SUCCESS, FAILED))
        .groupBy(*BATCH_KEY, F.col("completed_at").alias("reported_at"))
        .agg(F.max(F.struct("status", "row_count", "error_message")).alias("report"))
    )
    running_attempts = ledger.filter(F.col("status") == STARTED)
    is_success = F.col("report.status") == SUCCESS
    error_message = F.substring("report.error_message", 1, MAX_MESSAGE_LENGTH)
    return (
        as_of_join(
            running_attempts,
            completion_reports,
            BATCH_KEY,
            "started_at",
            "reported_at",
            forward=True,
        )
        .filter("reported_at IS NOT NULL")
        .withColumn("micros", epoch_micros("reported_at") - epoch_micros("started_at"))
        .withColumns(
            {
                "status": F.col("report.status"),
                "completed_at": F.col("reported_at"),
                "duration_ms": F.expr("micros DIV 1000"),
                "row_count": F.when(is_success, F.col("report.row_count")).otherwise(
                    F.col("row_count")
                ),
                "error_message": F.when(is_success, F.col("error_message")).otherwise(
                    error_message
                ),
            }
        )
        .select(*LEDGER)
    )


def batch_status(ledger: DataFrame) -> DataFrame:
    """Summarize attempts per batch and layer, including whether any succeeded and the latest status."""
    return ledger.groupBy(*BATCH_KEY).agg(
        F.count_distinct("started_at").alias("attempts"),
        F.bool_or(F.col("status") == SUCCESS).alias("is_processed"),
        F.max(F.struct("started_at", "status"))["status"].alias("latest_status"),
        F.min("started_at").alias("first_started_at"),
        F.max("started_at").alias("last_started_at"),
        F.expr(f"min(completed_at) {_SUCCESS_FILTER} AS first_success_at"),
    )


def run_health(ledger: DataFrame, now: datetime) -> DataFrame:
    """Report failed and stuck runs per layer and tenant, and whether the last success is stale."""
    status = F.col("status")
    is_stuck = (status == STARTED) & (
        F.col("started_at") < timestamp_literal(now - STUCK_AFTER)
    )
    is_stale = F.col("last_success_at") < timestamp_literal(now - STALE_AFTER)
    return (
        ledger.distinct()
        .groupBy("layer", "tenant_id")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(status == SUCCESS).alias("succeeded_runs"),
            F.count_if(status == FAILED).alias("failed_runs"),
            F.count_if(is_stuck).alias("stuck_runs"),
            F.expr(f"coalesce(sum(row_count) {_SUCCESS_FILTER}, 0) AS rows_written"),
            F.expr(f"avg(duration_ms) {_SUCCESS_FILTER} AS avg_duration_ms"),
            F.expr(f"max(completed_at) {_SUCCESS_FILTER} AS last_success_at"),
        )
        .withColumn("is_stale", F.coalesce(is_stale, F.lit(True)))
    )


def find_unprocessed_files(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return landed files with no successful bronze attempt, using the file path as the batch ID."""
    files = lines.groupBy("file_path").agg(
        F.count("*").alias("line_count"), F.max("arrived_at").alias("arrived_at")
    )
    bronze_status = batch_status(ledger.filter("layer = 'bronze'"))
    return (
        files.join(bronze_status, F.col("file_path") == F.col("batch_id"), "left")
        .filter("is_processed IS NOT TRUE")
        .selectExpr(
            *files.columns,
            "coalesce(attempts, 0) AS attempts",
            "last_started_at AS last_attempt_at",
        )
    )


def silver_backlog(bronze: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count each tenant's bronze rows ingested since the start of the last successful silver run covering it."""
    successful_runs = ledger.filter(f"layer = 'silver' AND status = '{SUCCESS}'")
    global_watermark = (
        successful_runs.filter("tenant_id IS NULL").agg(F.max("started_at")).scalar()
    )
    tenant_watermarks = successful_runs.groupBy("tenant_id").agg(
        F.max("started_at").alias("own_run")
    )
    pending_filter = "FILTER (WHERE (_ingest_timestamp <= processed_until) IS NOT TRUE)"
    return (
        bronze.groupBy("tenant_id", "_ingest_timestamp")
        .agg(F.count("*").alias("batch_rows"))
        .join(tenant_watermarks, "tenant_id", "left")
        .withColumn("processed_until", F.greatest("own_run", global_watermark))
        .groupBy("tenant_id", "processed_until")
        .agg(
            F.expr(f"coalesce(sum(batch_rows) {pending_filter}, 0) AS pending_rows"),
            F.expr(f"count(*) {pending_filter} AS pending_batches"),
            F.expr(f"min(_ingest_timestamp) {pending_filter} AS oldest_pending_ingest"),
        )
    )


def with_processing_times(
    events: DataFrame, bronze: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Add `_processed_timestamp` from the ledger to silver events built from `bronze`; null if pending.

    The value is the earliest completion of a successful silver run, for the event's tenant or all tenants,
    that started at or after ingestion. It is computed once per tenant and ingest batch, not per event.
    """
    # The scope is '*' for runs covering all tenants, and '+<tenant_id>' for single-tenant runs.
    successful_runs = ledger.filter(
        (F.col("layer") == "silver") & (F.col("status") == SUCCESS)
    ).selectExpr(
        "coalesce('+' || tenant_id, '*') AS scope",
        "started_at AS _source_ingest_ts",
        "completed_at",
    )
    batches = (
        bronze.selectExpr("tenant_id", "_ingest_timestamp AS _source_ingest_ts")
        .dropna()
        .distinct()
    )
    scoped_batches = batches.withColumn(
        "scope", F.expr("explode(array('+' || tenant_id, '*'))")
    )
    timeline = scoped_batches.unionByName(successful_runs, allowMissingColumns=True)
    aggregates = {"first_end": (F.min, F.col("completed_at"))}
    processing_times = (
        with_running_aggregates(
            timeline, ["scope"], "_source_ingest_ts", aggregates, backward=True
        )
        .filter("tenant_id IS NOT NULL")
        .groupBy(*batches.columns)
        .agg(F.min("first_end").alias("_processed_timestamp"))
    )
    return skew_safe_join(
        events,
        materialize(processing_times, "processing-times"),
        batches.columns,
        "left",
    )
