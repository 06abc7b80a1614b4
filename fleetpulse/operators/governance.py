"""Row-level access control, data retention and erasure."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.joins import skew_safe_join
from fleetpulse.schemas import DEVICE_KEY

BRONZE_RETENTION_DAYS = 90
QUARANTINE_RETENTION_DAYS = 180
# Silver and gold expire by event date.
HISTORY_RETENTION_DAYS = 365
# The flag that `mark_expired` and `mark_erased` add; it is never null.
DELETE_FLAG = "_must_go"


def filter_by_tenant(rows: DataFrame, tenant: str | None) -> DataFrame:
    """Return the rows for `tenant`, or all rows if it is None."""
    return rows if tenant is None else rows.filter(F.col("tenant_id") == tenant)


def filter_by_grants(
    rows: DataFrame, grants: DataFrame, reader_group: str
) -> DataFrame:
    """Return the rows of the tenants granted to `reader_group`. Access is denied by default."""
    granted_tenants = grants.filter(F.col("reader_group") == reader_group).select(
        "tenant_id"
    )
    return rows.join(granted_tenants, "tenant_id", "left_semi").select(*rows.columns)


def summarize_visibility(events: DataFrame, grants: DataFrame) -> DataFrame:
    """Summarize the data visible to each reader group, aggregating by tenant first to avoid join fan-out."""
    tenant_stats = events.groupBy("tenant_id").agg(
        F.count_distinct("device_id").alias("devices"),
        F.count("*").alias("events"),
        F.max("event_timestamp").alias("latest"),
    )
    return (
        grants.select("reader_group", "tenant_id")
        .distinct()
        .join(tenant_stats, "tenant_id", "left")
        .groupBy("reader_group")
        .agg(
            F.expr("count(events) AS visible_tenants"),
            F.expr("coalesce(sum(devices), 0) AS visible_devices"),
            F.expr("coalesce(sum(events), 0) AS visible_events"),
            F.expr("max(latest) AS latest_event"),
        )
    )


def with_retention_days(
    rows: DataFrame, default_days: int, tenants: DataFrame | None = None
) -> DataFrame:
    """Add `_retention_days` from the tenant's override, falling back to `default_days`."""
    if tenants is None:
        return rows.withColumn("_retention_days", F.lit(default_days))
    overrides = tenants.selectExpr("tenant_id", "retention_days AS _retention_days")
    joined = skew_safe_join(rows, overrides, ["tenant_id"], "left")
    return joined.fillna({"_retention_days": default_days})


def mark_expired(
    rows: DataFrame, now: datetime, default_days: int, tenants: DataFrame | None = None
) -> DataFrame:
    """Flag the rows whose ingest date is older than their retention period."""
    is_expired = F.expr(
        f"datediff(DATE '{now.date()}', date(_ingest_timestamp)) > _retention_days"
    )
    return with_retention_days(rows, default_days, tenants).withColumn(
        DELETE_FLAG, is_expired
    )


def get_erasure_targets(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct tenants and devices to erase. A null device id targets the whole tenant."""
    tenants = requests.filter("device_id IS NULL").select("tenant_id")
    return tenants.distinct(), requests.select(*DEVICE_KEY).dropna().distinct()


def mark_erased(rows: DataFrame, tenants: DataFrame, devices: DataFrame) -> DataFrame:
    """Flag the rows matching `get_erasure_targets`. Tables without `device_id` match by tenant only."""
    rows = rows.withColumn(DELETE_FLAG, F.lit(False))
    for targets in (tenants, devices) if "device_id" in rows.columns else (tenants,):
        joined = skew_safe_join(
            rows, targets.selectExpr("*", "true AS _hit"), targets.columns, "left"
        )
        rows = joined.withColumn(DELETE_FLAG, F.coalesce("_hit", DELETE_FLAG)).drop(
            "_hit"
        )
    return rows
