"""Run the batch jobs against an extract, starting from empty tables."""

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.config import Settings
from fleetpulse.functions.clock import timestamp_literal
from fleetpulse.functions.rules import apply_rule_overrides
from fleetpulse.operators.changes import split_removed_and_added
from fleetpulse.operators.joins import sum_by_key
from fleetpulse.operators.layout import as_is
from fleetpulse.operators.lineage import DateRange, estimate_backfill
from fleetpulse.plans.backfill import run_backfill
from fleetpulse.plans.bronze import run_bronze
from fleetpulse.plans.chain import run_all
from fleetpulse.plans.gold import audit_gold, compute_control_totals, run_gold
from fleetpulse.plans.history import read_change_log, read_silver_as_of, silver_write
from fleetpulse.plans.recovery import rebuild, restore
from fleetpulse.plans.removal import run_history_retention
from fleetpulse.plans.silver import device_events, run_silver
from fleetpulse.plans.upsert import upsert
from fleetpulse.queries.extract import (
    AS_OF,
    DAY_AGO,
    WEEK_AGO,
    Extract,
    format_arrays_as_text,
)
from fleetpulse.schemas import (
    DEVICE_KEY,
    DEVICE_HEALTH_DAILY,
    EVENT_SUMMARY_COLUMNS,
    REQUIRED_FIELDS,
    TENANT_SLA_HOURLY,
)
from fleetpulse.session import create_literal_df
from fleetpulse.sources.lake import Lake
from fleetpulse.sources.scratch import materialize

CHANGE_FEED_SETTINGS = Settings(change_feed=True)
BACKFILLED_DATES = DateRange(date(2025, 6, 20), date(2025, 6, 26))
CHANGED_RULES = {
    "cpu_pct_in_range": {"severity": "ERROR"},
    "connected_clients_non_negative": {"severity": "WARN"},
    "throughput_plausible": {
        "severity": "ERROR",
        "broken_when": "throughput_mbps_down > 1000",
    },
}

_RUN_REPORT_SCHEMA = {
    "run_no": "int",
    "run_time": "timestamp_ntz",
    "high_water_mark": "timestamp_ntz",
    "rows_read": "bigint",
    "rows_quarantined": "bigint",
    "rows_inserted": "bigint",
    "rows_updated": "bigint",
    "silver_rows": "bigint",
}


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return bronze after ingesting the landing files twice; the second run finds no new files."""
    extract = Extract(spark, folder)
    lake = extract.new_lake()
    landing = extract.new_landing(extract.lines())
    run_bronze(lake, landing, AS_OF)
    run_bronze(lake, landing, AS_OF)
    return format_arrays_as_text(lake.bronze.read())


def silver_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver after an initial load of bronze as of a week ago and an incremental run on all of bronze."""
    extract = Extract(spark, folder)
    lake = extract.new_lake()
    run_silver(lake, AS_OF, bronze=extract.ingested(until=WEEK_AGO))
    run_silver(lake, AS_OF, bronze=extract.bronze())
    return lake.silver.read()


def silver_incremental_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Report metrics for four weekly silver runs ending at `AS_OF` and one more run a day later."""
    extract = Extract(spark, folder)
    lake = extract.new_lake()
    reports = []
    for run_no, offset_days in enumerate((-21, -14, -7, 0, 1), start=1):
        now = AS_OF + timedelta(offset_days)
        result = run_silver(lake, now, bronze=extract.ingested(until=now))
        silver_count = lake.silver.read().count()
        reports.append(
            vars(result)
            | {"run_no": run_no, "run_time": now, "silver_rows": silver_count}
        )
    return create_literal_df(spark, _RUN_REPORT_SCHEMA, reports)


def _build_lake_as_of(extract: Extract, cutoff: datetime) -> Lake:
    """Build a lake as if silver had been loaded at `cutoff` with all events ingested by then."""
    lake = extract.new_lake()
    with extract.silver_to_store(until=cutoff) as events:
        lake.silver.append(
            events.withColumn("_processed_timestamp", timestamp_literal(cutoff)), as_is
        )
    return lake


def _upsert_since(
    lake: Lake, extract: Extract, cutoff: datetime, *, feed: bool = False
) -> None:
    with silver_write(
        lake, "upsert", AS_OF, logged=feed
    ) as txn, extract.silver_to_store(after=cutoff) as events:
        upsert(txn, events, layout=as_is)


def silver_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the silver inserts and updates produced by upserting the last week's ingested events."""
    extract = Extract(spark, folder)
    lake = _build_lake_as_of(extract, WEEK_AGO)
    _upsert_since(lake, extract, WEEK_AGO, feed=True)
    return read_change_log(lake).select("change_type", *EVENT_SUMMARY_COLUMNS)


def silver_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the silver change log after two weekly runs, a backfill, a catch-up run and one-year retention cleanup."""
    extract = Extract(spark, folder)
    lake = extract.new_lake()
    for cutoff in (WEEK_AGO - timedelta(7), WEEK_AGO):
        run_silver(lake, AS_OF, CHANGE_FEED_SETTINGS, extract.ingested(until=cutoff))
    run_backfill(
        lake,
        BACKFILLED_DATES,
        AS_OF,
        CHANGE_FEED_SETTINGS,
        layers=["silver"],
        bronze=extract.bronze(),
    )
    run_silver(lake, AS_OF, CHANGE_FEED_SETTINGS, extract.bronze())
    run_history_retention(lake, AS_OF, CHANGE_FEED_SETTINGS)
    return read_change_log(lake).select(
        "version", "change_type", *EVENT_SUMMARY_COLUMNS
    )


def silver_time_travel(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the last day's ingested events, then read silver as of a day ago."""
    extract = Extract(spark, folder)
    lake = _build_lake_as_of(extract, DAY_AGO)
    _upsert_since(lake, extract, DAY_AGO, feed=True)
    return read_silver_as_of(lake, DAY_AGO).select(*EVENT_SUMMARY_COLUMNS)


def gold_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the four gold tables and return their control totals."""
    extract = Extract(spark, folder)
    lake = extract.new_lake()
    lake.load(silver=extract.silver())
    run_gold(lake, AS_OF)
    return compute_control_totals(lake)


def _build_lake_with_stale_gold(extract: Extract) -> Lake:
    """Build a lake where the last day's ingested events are in silver but not yet in gold."""
    lake = _build_lake_as_of(extract, DAY_AGO)
    run_gold(lake, DAY_AGO)
    _upsert_since(lake, extract, DAY_AGO)
    return lake


def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh gold with the last day's ingested events and return the hourly SLA table, flagging recomputed rows."""
    lake = _build_lake_with_stale_gold(Extract(spark, folder))
    run_gold(lake, AS_OF)
    is_refreshed = F.col("_processed_timestamp") == timestamp_literal(AS_OF)
    return lake.tenant_sla_hourly.read().select(
        *TENANT_SLA_HOURLY, is_refreshed.alias("refreshed")
    )


def gold_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report discrepancies between gold and silver when the last successful gold run was a day ago."""
    return audit_gold(_build_lake_with_stale_gold(Extract(spark, folder)))


def medallion_run_all(spark: SparkSession, folder: str) -> DataFrame:
    """Process the landing files through bronze, silver and gold, and return daily device health."""
    extract = Extract(spark, folder)
    lake = extract.new_lake()
    run_all(lake, extract.new_landing(extract.lines()), AS_OF)
    return lake.device_health_daily.read().select(*DEVICE_HEALTH_DAILY)


def backfill_plan(
    spark: SparkSession,
    folder: str,
    dates: DateRange = DateRange(date(2025, 6, 1), date(2025, 6, 26)),
) -> DataFrame:
    """Dry-run a backfill and report what it would read, reject and write for each day."""
    extract = Extract(spark, folder)
    return estimate_backfill(
        extract.bronze(), AS_OF, dates, by_ingest_date=extract.by_ingest_date
    )


def backfill_range(
    spark: SparkSession, folder: str, dates: DateRange = BACKFILLED_DATES
) -> DataFrame:
    """Backfill a range of event dates into a silver table last loaded a week ago, and return the table."""
    extract = Extract(spark, folder)
    lake = _build_lake_as_of(extract, WEEK_AGO)
    run_backfill(lake, dates, AS_OF, bronze=extract.bronze())
    return lake.silver.read().select(*EVENT_SUMMARY_COLUMNS)


def backfill_tenant(
    spark: SparkSession,
    folder: str,
    tenant: str = "isp_03",
    dates: DateRange = DateRange(date(2025, 1, 1), date(2025, 6, 22)),
) -> DataFrame:
    """Return daily device health after backfilling one tenant into a lake loaded with all other tenants."""
    extract = Extract(spark, folder)
    lake = extract.new_lake()
    lake.load(silver=extract.silver().filter(F.col("tenant_id") != tenant))
    run_gold(lake, AS_OF)
    run_backfill(lake, dates, AS_OF, tenant=tenant, bronze=extract.bronze())
    return lake.device_health_daily.read().select(*DEVICE_HEALTH_DAILY)


def clustered_device_lookup(
    spark: SparkSession,
    folder: str,
    tenant: str = "isp_01",
    device: str = "gw-00000000",
) -> DataFrame:
    """Look up one device's events for the last seven days in the stored silver table."""
    extract = Extract(spark, folder)
    lake = extract.new_lake()
    lake.load(silver=extract.silver())
    events = device_events(
        lake, tenant, device, DateRange(WEEK_AGO.date(), DAY_AGO.date())
    )
    telemetry_columns = [
        "firmware_version",
        "signal_strength_dbm",
        "throughput_mbps_down",
    ]
    return events.select(
        *REQUIRED_FIELDS,
        *telemetry_columns,
        "health_score",
        "reboot_flag",
        "error_count",
    )


def _build_loaded_lake(extract: Extract) -> Lake:
    lake = extract.new_lake()
    run_silver(lake, AS_OF, bronze=extract.bronze())
    run_gold(lake, AS_OF)
    return lake


def silver_gold_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver and gold retention audits for runs at `AS_OF` and when mid-June 2025 data is a year old."""
    lake = _build_loaded_lake(Extract(spark, folder))
    first_audit, second_audit = (
        run_history_retention(lake, now).select(
            F.lit(now.date().isoformat()).alias("run_date"), "*"
        )
        for now in (AS_OF, datetime(2026, 6, 20))
    )
    return first_audit.union(second_audit)


def rule_change_rebuild(
    spark: SparkSession, folder: str, rule_overrides: Mapping = CHANGED_RULES
) -> DataFrame:
    """Compare event count and average health per device-day before and after a rebuild with rule overrides."""
    extract = Extract(spark, folder)
    lake = _build_loaded_lake(extract)
    keys = [*DEVICE_KEY, "event_date"]

    def read_metrics(suffix: str) -> DataFrame:
        metric_exprs = (
            f"event_count AS events_{suffix}",
            f"avg_health_score AS avg_health_{suffix}",
        )
        return lake.device_health_daily.read().selectExpr(*keys, *metric_exprs)

    metrics_before = materialize(read_metrics("before"), "figures")
    rebuild(
        lake,
        AS_OF,
        Settings(rules=apply_rule_overrides(rule_overrides)),
        extract.bronze(),
    )
    count_columns = ["events_before", "events_after"]
    comparison = metrics_before.join(read_metrics("after"), keys, "full").fillna(
        0, count_columns
    )
    return comparison.select(
        *keys, *count_columns, "avg_health_before", "avg_health_after"
    )


def medallion_restore(spark: SparkSession, folder: str) -> DataFrame:
    """Roll back to the first of three runs and report removed and restored row counts per silver partition."""
    extract = Extract(spark, folder)
    lake = extract.new_lake()
    keys = ["event_date", "tenant_id"]
    for cutoff in (WEEK_AGO, AS_OF - timedelta(3), None):
        run_silver(lake, AS_OF, CHANGE_FEED_SETTINGS, extract.ingested(until=cutoff))
        run_gold(lake, AS_OF)

    def count_by_partition(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.count("*").alias(alias))

    counts_before = materialize(
        count_by_partition(lake.silver.read(), "rows_before"), "census"
    )
    version = restore(lake, 1, AS_OF)
    removed, restored = split_removed_and_added(
        read_change_log(lake, after=version - 1), keys
    )
    return sum_by_key(
        keys,
        counts_before,
        count_by_partition(removed, "rows_removed"),
        count_by_partition(restored, "rows_restored"),
        count_by_partition(lake.silver.read(), "rows_after"),
        lake.device_health_daily.read().selectExpr(*keys, "event_count AS gold_events"),
    )
