"""Queries that run the streaming jobs on an extract, restarting each job between input batches."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse import schemas
from fleetpulse.config import Settings
from fleetpulse.operators.incidents import filter_reportable_episodes
from fleetpulse.operators.quality import summarize_dropped_rows
from fleetpulse.operators.rollups import DEVICE_DAILY_ROLLUP, DEVICE_WINDOW_ROLLUP
from fleetpulse.queries.extract import (
    AS_OF,
    DAY_AGO,
    WEEK_AGO,
    Extract,
    format_arrays_as_text,
)
from fleetpulse.session import map_concurrently
from fleetpulse.sources.lake import Lake
from fleetpulse.streaming import alerts, gold, live, silver
from fleetpulse.streaming.chain import run_stream_all
from fleetpulse.streaming.ingest import summarize_ingestion, run_stream_ingest
from fleetpulse.streaming.runner import Flow, run_flow


def _run_stream_over_bronze(
    spark: SparkSession, folder: str, flow: Flow, *cutoffs: datetime
) -> Lake:
    """Replay bronze through `flow` in batches split at `cutoffs`, and return the resulting lake."""
    extract = Extract(spark, folder)
    lake = extract.new_lake()
    for feed in extract.replay(*cutoffs):
        run_flow(lake, flow, feed, AS_OF)
    return lake


def bronze_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return bronze after streaming runs at `DAY_AGO` and `AS_OF`, each ingesting the files landed by then."""
    extract = Extract(spark, folder)
    earlier_lines, later_lines = extract.lines_around(DAY_AGO)
    lake = extract.new_lake()
    landing = extract.new_landing(earlier_lines)
    run_stream_ingest(lake, landing, DAY_AGO)
    landing.deliver(later_lines)
    run_stream_ingest(lake, landing, AS_OF)
    return format_arrays_as_text(lake.bronze.read().select(*schemas.BRONZE))


def tenant_isolated_ingest(
    spark: SparkSession, folder: str, tenant: str = "isp_01"
) -> DataFrame:
    """Summarize ingestion per lane after moving a high-volume tenant to a dedicated stream at `DAY_AGO`."""
    extract = Extract(spark, folder)
    earlier_lines, later_lines = extract.lines_around(DAY_AGO)
    lake = extract.new_lake()
    landing = extract.new_landing(earlier_lines)
    run_stream_ingest(lake, landing, DAY_AGO)
    landing.deliver(later_lines)
    lane_options = [{"tenant": tenant}, {"dedicated": [tenant]}]
    map_concurrently(
        spark,
        lambda options: run_stream_ingest(lake, landing, AS_OF, **options),
        lane_options,
    )
    return summarize_ingestion(lake, "lane")


def stream_medallion(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full streaming pipeline on the landing files and return the hourly SLA metrics."""
    extract = Extract(spark, folder)
    earlier_lines, later_lines = extract.lines_around(DAY_AGO)
    lake = extract.new_lake()
    landing = extract.new_landing(earlier_lines)
    run_stream_all(lake, landing, AS_OF)
    landing.deliver(later_lines)
    run_stream_all(lake, landing, AS_OF)
    return lake.stream_sla_hourly.read().select(*schemas.STREAM_SLA_HOURLY)


def stream_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Return the append-only streaming silver table."""
    lake = _run_stream_over_bronze(spark, folder, silver.build_append_flow(), DAY_AGO)
    return format_arrays_as_text(
        lake.stream_silver.read().select(*schemas.STREAM_SILVER)
    )


def stream_expectations(spark: SparkSession, folder: str) -> DataFrame:
    """Sum passed and failed row counts per expectation across all micro-batches."""
    lake = _run_stream_over_bronze(spark, folder, silver.EXPECTATION_METRICS, DAY_AGO)
    totals = (F.sum(name).alias(name) for name in ("passed_rows", "failed_rows"))
    return lake.expectation_metrics.read().groupBy("expectation", "policy").agg(*totals)


def stream_drop_review(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize rows dropped by the stream and retained for review, per tenant, hour and expectation."""
    lake = _run_stream_over_bronze(
        spark,
        folder,
        silver.build_append_flow(Settings(review_dropped_rows=True)),
        DAY_AGO,
    )
    return summarize_dropped_rows(lake.drop_counts.read())


def stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a stream of event deliveries into silver and return the result."""
    lake = _run_stream_over_bronze(
        spark, folder, silver.build_upsert_flow(), WEEK_AGO, DAY_AGO
    )
    return lake.silver.read().select(*schemas.EVENT_SUMMARY_COLUMNS)


def stream_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the stream, keeping the first valid delivery of each event."""
    lake = _run_stream_over_bronze(
        spark, folder, silver.DEDUPLICATED_EVENTS, WEEK_AGO, DAY_AGO
    )
    return lake.first_deliveries.read().select(
        "tenant_id",
        "event_id",
        "_ingest_timestamp",
        "device_id",
        "event_timestamp",
        "throughput_mbps_down",
    )


def stream_device_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily device rollup from the streaming pipeline."""
    lake = _run_stream_over_bronze(spark, folder, gold.DEVICE_DAYS, DAY_AGO)
    return lake.stream_device_days.read().select(*DEVICE_DAILY_ROLLUP.published)


def stream_tenant_sla_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly SLA metrics from the streaming pipeline."""
    lake = _run_stream_over_bronze(spark, folder, gold.SERVICE_LEVEL, DAY_AGO)
    return lake.stream_sla_hourly.read().select(*schemas.STREAM_SLA_HOURLY)


def device_kpis_5min(spark: SparkSession, folder: str) -> DataFrame:
    """Return device KPIs in five-minute event-time windows, including late-arriving rows."""
    lake = _run_stream_over_bronze(spark, folder, gold.DEVICE_WINDOWS, DAY_AGO)
    return (
        lake.device_kpis_5min.read()
        .select(*DEVICE_WINDOW_ROLLUP.published)
        .drop("event_date")
    )


def device_kpis_5min_live(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live dashboard's five-minute windows, each emitted once when the watermark closes it."""
    extract = Extract(spark, folder)
    lake = extract.new_lake()
    for feed in extract.replay(DAY_AGO):
        live.run_live_windows(lake, feed.stream)
    return (
        lake.live_device_windows.read()
        .select(*DEVICE_WINDOW_ROLLUP.published)
        .drop("event_date")
    )


def stream_degraded_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Return episodes of closely spaced unhealthy readings."""
    lake = _run_stream_over_bronze(spark, folder, alerts.DEGRADED_RUNS, DAY_AGO)
    return filter_reportable_episodes(lake.degraded_runs.read())


def stream_reboot_storm_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one alert per device and day with more than three reboots."""
    lake = _run_stream_over_bronze(spark, folder, alerts.STORM_ALERTS, DAY_AGO)
    return lake.storm_alerts.read().select(*schemas.REBOOT_STORM_ALERTS)
