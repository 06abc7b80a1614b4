"""Monitoring reports for on-call engineers. Callers choose the time window by filtering the input."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.clock import (
    epoch_days,
    to_date_string,
    epoch_micros,
    epoch_seconds,
    timestamp_literal,
    timestamp_literal_sql,
    time_bucket,
)
from fleetpulse.functions.stats import percent, percentiles
from fleetpulse.operators.lineage import DateRange
from fleetpulse.schemas import DEVICE_KEY

# A daily reboot count above this threshold is a reboot storm.
REBOOT_STORM_THRESHOLD = 3
# Flag daily throughput below this fraction of a baseline with at least `MIN_BASELINE_DAYS` days of data.
THROUGHPUT_DROP_RATIO = 0.5
MIN_BASELINE_DAYS = 3
# Bronze is loaded hourly, so a gap longer than this exceeds normal delays.
MAX_INGEST_GAP_HOURS = 3
# A device counts as silent after this long without an event.
SILENT_AFTER_HOURS = 48
# The SLA is breached while the percentage of healthy devices is below this target.
HEALTHY_PCT_TARGET = 50.0


# ---- Bronze reports


def freshness(bronze: DataFrame) -> DataFrame:
    """Return the data volume and the event and ingest time ranges for each tenant."""
    timestamp_cols = {"event": "event_timestamp", "ingest": "_ingest_timestamp"}
    agg_funcs = {"earliest": F.min, "latest": F.max}
    return bronze.groupBy("tenant_id").agg(
        F.count("*").alias("event_count"),
        F.count_distinct("device_id").alias("unique_devices"),
        *(
            agg_func(column).alias(f"{prefix}_{suffix}")
            for suffix, column in timestamp_cols.items()
            for prefix, agg_func in agg_funcs.items()
        ),
    )


def ingest_lag(bronze: DataFrame) -> DataFrame:
    """Return the distribution of event-to-ingest lag per tenant, in whole seconds."""
    lag = epoch_seconds("_ingest_timestamp") - epoch_seconds("event_timestamp")
    quantiles = {
        f"p{percentile}_lag_sec": percentile / 100 for percentile in (50, 95, 99)
    }
    return (
        bronze.withColumn("lag", lag)
        .groupBy("tenant_id")
        .agg(
            F.avg("lag").alias("avg_lag_sec"),
            *percentiles("lag", quantiles),
            F.max("lag").alias("max_lag_sec"),
        )
    )


def tenant_share(bronze: DataFrame) -> DataFrame:
    """Return each tenant's share of rows, flagging a tenant above 50% as a noisy neighbour."""
    tenant_counts = bronze.groupBy("tenant_id").agg(F.count("*").alias("event_count"))
    total = tenant_counts.agg(F.sum("event_count")).scalar()
    return tenant_counts.withColumns(
        {
            "share_pct": percent("event_count", total),
            "is_noisy": F.col("event_count") * 2 > total,
        }
    )


def detect_ingest_gaps(
    bronze: DataFrame, now: datetime, threshold_hours: int = MAX_INGEST_GAP_HOURS
) -> DataFrame:
    """Return each tenant's bronze ingest gaps longer than `threshold_hours`, up to `now`.

    `rows_after` is the size of the batch that ended a gap: a large one means a flushed backlog.
    """
    tenant_window = Window.partitionBy("tenant_id").orderBy("gap_start")
    return (
        bronze.groupBy("tenant_id", F.col("_ingest_timestamp").alias("gap_start"))
        .count()
        .select(
            "tenant_id",
            "gap_start",
            F.lead("gap_start").over(tenant_window).alias("gap_end"),
            F.lead("count").over(tenant_window).alias("rows_after"),
        )
        .selectExpr(
            "*",
            f"bigint(coalesce(gap_end, {timestamp_literal_sql(now)}) - gap_start) AS gap_sec",
        )
        .filter(f"gap_sec > {threshold_hours * 3600}")
    )


# ---- Clean event reports


def freshness_sla(events: DataFrame, tenants: DataFrame, now: datetime) -> DataFrame:
    """Check each registered tenant's latest event against its freshness SLA."""
    latest_events = (
        events.filter(F.col("event_timestamp") <= timestamp_literal(now))
        .groupBy("tenant_id")
        .agg(F.max("event_timestamp").alias("latest_event"))
    )
    is_fresh = F.expr("(staleness_sec <= 60L * sla_minutes) IS TRUE")
    return (
        tenants.select("tenant_id", "tenant_name", "sla_minutes")
        .join(latest_events, "tenant_id", "left")
        .withColumn(
            "staleness_sec",
            (timestamp_literal(now) - F.col("latest_event")).cast("bigint"),
        )
        .withColumn("within_sla", F.when(F.col("sla_minutes").isNotNull(), is_fresh))
    )


def silver_lag(events: DataFrame) -> DataFrame:
    """Summarize silver processing lag per tenant and ingest date, in whole seconds.

    Lag is measured from `_source_ingest_ts` to `_processed_timestamp`, which is null for pending events.
    """
    lag_micros = epoch_micros("_processed_timestamp") - epoch_micros(
        "_source_ingest_ts"
    )
    return (
        events.withColumn("micros", lag_micros)
        .withColumn("lag", F.expr("(micros - pmod(micros, 1000000)) DIV 1000000"))
        .groupBy("tenant_id", to_date_string("_source_ingest_ts").alias("ingest_date"))
        .agg(
            F.expr("count(lag) AS processed_events"),
            F.expr("count_if(lag IS NULL) AS pending_events"),
            F.expr(
                "count_if(_processed_timestamp < event_timestamp + INTERVAL 1 HOUR) AS within_hour_events"
            ),
            *percentiles("lag", {"p50_lag_sec": 0.5, "p95_lag_sec": 0.95}),
            F.expr("max(lag) AS max_lag_sec"),
        )
    )


def device_coverage(events: DataFrame, date_range: DateRange) -> DataFrame:
    """Report day-over-day changes in active devices per tenant and date.

    `events` must include the day before `date_range` starts.
    """
    in_range_sql = f"BETWEEN DATE '{date_range.first}' AND DATE '{date_range.last}'"
    return (
        events.selectExpr(*DEVICE_KEY, "date(event_timestamp) AS day")
        .selectExpr(
            *DEVICE_KEY, "stack(2, day, true, day + 1, false) AS (day, same_day)"
        )
        .filter(f"day {in_range_sql}")
        .groupBy(*DEVICE_KEY, "day")
        .agg(
            F.expr("bool_or(same_day) AS today"),
            F.expr("bool_or(NOT same_day) AS yesterday"),
        )
        .groupBy("tenant_id", F.expr("string(day) AS event_date"))
        .agg(
            F.expr("count_if(today) AS unique_devices"),
            F.expr("count_if(yesterday) AS previous_devices"),
            F.expr("count_if(NOT yesterday) AS appeared_devices"),
            F.expr("count_if(NOT today) AS missing_devices"),
        )
        .withColumn("device_change", F.expr("unique_devices - previous_devices"))
    )


def find_silent_devices(
    events: DataFrame, now: datetime, threshold_hours: int = SILENT_AFTER_HOURS
) -> DataFrame:
    """Return devices with no events for more than `threshold_hours`, along with their last known state."""
    last_event_sql = (
        "max(struct(event_timestamp, health_score, firmware_version)) AS last"
    )
    return (
        events.groupBy(*DEVICE_KEY)
        .agg(F.expr(last_event_sql), F.expr("count(*) AS event_count"))
        .selectExpr(
            *DEVICE_KEY,
            "last.event_timestamp AS last_seen",
            f"bigint({timestamp_literal_sql(now)} - last.event_timestamp) AS silent_sec",
            "last.health_score AS last_health_score",
            "last.firmware_version AS last_firmware_version",
            "event_count",
        )
        .filter(f"silent_sec > {threshold_hours * 3600}")
    )


def signal_distribution(events: DataFrame) -> DataFrame:
    """Count events per tenant and signal quality bucket."""
    return events.groupBy("tenant_id", "signal_quality_bucket").agg(
        F.expr("count(*) AS event_count")
    )


def _top_n_per_tenant(df: DataFrame, rank_col: str, limit: int, *order_by) -> DataFrame:
    """Return the top `limit` rows per tenant. Spark applies the limit within each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("tenant_id").orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def top_error_codes(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return each tenant's top error codes by affected device count. Requires an `error_codes` column."""
    code_counts = (
        events.selectExpr(*DEVICE_KEY, "sort_array(error_codes) AS codes")
        .selectExpr("*", "posexplode(codes) AS (place, error_code)")
        .filter("error_code IS NOT NULL")
        .groupBy("tenant_id", "error_code")
        .agg(
            F.count_distinct("device_id").alias("device_count"),
            F.expr(
                "count_if(get(codes, place - 1) IS DISTINCT FROM error_code) AS event_count"
            ),
            F.count("*").alias("occurrences"),
        )
    )
    order_by = (F.desc("device_count"), F.desc("occurrences"), "error_code")
    return _top_n_per_tenant(code_counts, "code_rank", limit, *order_by).select(
        "tenant_id",
        "error_code",
        "code_rank",
        "device_count",
        "event_count",
        "occurrences",
    )


# ---- Gold reports


def worst_devices(device_days: DataFrame, limit: int = 50) -> DataFrame:
    """Return each tenant's devices with the lowest average health score, weighting active days equally."""
    device_stats = device_days.groupBy(*DEVICE_KEY).agg(
        F.expr("avg(avg_health_score) AS avg_health_score"),
        F.expr("sum(reboot_count) AS total_reboots"),
        F.expr("sum(total_errors) AS total_errors"),
        F.expr("sum(poor_signal_events) AS poor_signal_events"),
    )
    # Round so that floating-point summation order cannot affect the ranking.
    order_by = (F.round("avg_health_score", 6), "device_id")
    ranked = _top_n_per_tenant(device_stats, "device_rank", limit, *order_by)
    return ranked.select(
        *DEVICE_KEY, "device_rank", *device_stats.drop(*DEVICE_KEY).columns
    )


def detect_reboot_storms(device_days: DataFrame) -> DataFrame:
    """Return device-days with more than `REBOOT_STORM_THRESHOLD` reboots."""
    reboot_storms = device_days.filter(F.col("reboot_count") > REBOOT_STORM_THRESHOLD)
    return reboot_storms.select(
        *DEVICE_KEY, "event_date", "reboot_count", "avg_health_score"
    )


def detect_throughput_drops(
    device_days: DataFrame, baseline_days: int = 7
) -> DataFrame:
    """Compare each device's daily download throughput with its average over the preceding `baseline_days`."""
    throughput_col = "avg_throughput_down_mbps"
    device_window = Window.partitionBy(*DEVICE_KEY).orderBy(epoch_days("event_date"))
    baseline_window = device_window.rangeBetween(-baseline_days, -1)
    is_drop_sql = f"(baseline_days >= {MIN_BASELINE_DAYS} AND baseline_ratio < {THROUGHPUT_DROP_RATIO}) IS TRUE"
    return (
        device_days.filter(F.col(throughput_col).isNotNull())
        .select(
            *DEVICE_KEY,
            "event_date",
            throughput_col,
            F.count("*").over(baseline_window).cast("int").alias("baseline_days"),
            F.avg(throughput_col).over(baseline_window).alias("baseline_mbps"),
        )
        .withColumn("baseline_ratio", F.try_divide(throughput_col, "baseline_mbps"))
        .withColumn("is_drop", F.expr(is_drop_sql))
    )


def number_sla_hours(sla_hours: DataFrame) -> DataFrame:
    """Add a chronological row number to each tenant's hourly SLA records."""
    tenant_window = Window.partitionBy("tenant_id").orderBy("event_date", "event_hour")
    return sla_hours.select(F.row_number().over(tenant_window).alias("row_no"), "*")


def detect_sla_breaches(
    sla_hours: DataFrame, target_pct: float = HEALTHY_PCT_TARGET
) -> DataFrame:
    """Return one row per period of consecutive hours in which a tenant missed the SLA target."""
    tenant_window = Window.partitionBy("tenant_id").orderBy("hour")
    return (
        sla_hours.filter(F.col("healthy_device_pct") < target_pct)
        .withColumn(
            "hour",
            F.expr("to_timestamp_ntz(event_date) + make_dt_interval(0, event_hour)"),
        )
        # Gaps and islands: the hour bucket minus the row number is constant across consecutive hours.
        .withColumn(
            "run", time_bucket("hour", 3600) - F.row_number().over(tenant_window)
        )
        .groupBy("tenant_id", "run")
        .agg(
            F.expr("min(hour) AS breach_start"),
            F.expr("max(hour) + INTERVAL 1 HOUR AS breach_end"),
            F.expr("count(*) AS breach_hours"),
            F.expr("min(healthy_device_pct) AS worst_healthy_pct"),
            F.expr("sum(active_devices - healthy_devices) AS unhealthy_device_hours"),
        )
        .drop("run")
    )
