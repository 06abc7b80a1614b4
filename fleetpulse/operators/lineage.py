"""Lineage reports for bronze rows: cross-layer reconciliation, late arrivals and backfill estimates."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.clock import epoch_days, to_date_string, timestamp_literal
from fleetpulse.functions.rules import RULES, Rule
from fleetpulse.functions.stats import finite_or_null, percent
from fleetpulse.operators.events import (
    EVENT_KEY,
    build_silver_events,
    build_silver_events_since,
)
from fleetpulse.operators.joins import sum_by_key, skew_safe_join
from fleetpulse.operators.quality import filter_clean_rows, is_clean

# Relative tolerance for comparing sums of doubles, which vary with summation order.
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of event dates from `first` to `last`."""

    first: date
    last: date

    def __post_init__(self):
        if self.last < self.first:
            raise ValueError(
                f"the range ends on {self.last}, before its start on {self.first}"
            )

    @property
    def start(self) -> datetime:
        return datetime.combine(self.first, time())

    @property
    def end(self) -> datetime:
        """The exclusive upper bound: midnight after the last date."""
        return datetime.combine(self.last + timedelta(1), time())

    def days(self) -> list[str]:
        """Return every date in the range, formatted as yyyy-MM-dd."""
        num_days = (self.last - self.first).days + 1
        return [
            (self.first + timedelta(offset)).isoformat() for offset in range(num_days)
        ]

    def holds(self, timestamp_col: str) -> Column:
        """Return a range predicate on `timestamp_col` that can be pushed down to the Parquet scan."""
        return (F.col(timestamp_col) >= timestamp_literal(self.start)) & (
            F.col(timestamp_col) < timestamp_literal(self.end)
        )


def reconcile(bronze: DataFrame, now: datetime) -> DataFrame:
    """Count bronze rows that are quarantined, superseded or in silver, per ingest date and tenant."""
    keys = ["_ingest_date", "tenant_id"]
    bronze_counts = bronze.groupBy(*keys).agg(
        F.count("*").alias("bronze_rows"),
        F.count_if(~is_clean(now)).alias("quarantined_rows"),
    )
    silver_counts = (
        build_silver_events(bronze, now, keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("silver_rows"))
    )
    return sum_by_key(keys, bronze_counts, silver_counts).select(
        *keys,
        "bronze_rows",
        "quarantined_rows",
        F.expr("bronze_rows - quarantined_rows - silver_rows AS superseded_rows"),
        "silver_rows",
        percent("silver_rows", "bronze_rows").alias("completeness_pct"),
    )


def layer_counts(
    bronze: DataFrame, quarantine: DataFrame, silver: DataFrame, device_days: DataFrame
) -> DataFrame:
    """Count records per tenant in each stored layer. Gold is complete when its event count matches silver."""

    def aggregate_by_tenant(df: DataFrame, aggregate_sql: str) -> DataFrame:
        return df.groupBy("tenant_id").agg(F.expr(aggregate_sql))

    return sum_by_key(
        ["tenant_id"],
        aggregate_by_tenant(bronze, "count(*) AS bronze_rows"),
        aggregate_by_tenant(quarantine, "count(*) AS quarantined_rows"),
        aggregate_by_tenant(silver, "count(*) AS silver_rows"),
        aggregate_by_tenant(device_days, "sum(event_count) AS gold_events"),
    )


def find_gold_mismatches(
    silver: DataFrame, expected: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return partitions where the `stored` gold table differs from the `expected` one derived from silver.

    The `finding` is `missing` or `orphaned` if only one side has rows, `miscounted` if the row counts
    differ, `outdated` if silver was written after gold, and `different` if only the values differ.
    Percentiles are approximate, so they are not compared.
    """
    partition_cols = ["event_date", "tenant_id"]
    compared_dtypes = {
        name: dtype for name, dtype in expected.dtypes if not re.search(r"_p\d\d", name)
    }
    checksum = F.xxhash64(
        *(name for name, dtype in compared_dtypes.items() if dtype != "double")
    )
    abs_values = (
        F.zeroifnull(F.abs(finite_or_null(name)))
        for name, dtype in compared_dtypes.items()
        if dtype == "double"
    )
    magnitude = sum(abs_values, F.lit(0.0))

    def summarize_partitions(
        df: DataFrame, prefix: str, *extra_aggregates: Column
    ) -> DataFrame:
        return df.groupBy(*partition_cols).agg(
            F.count("*").alias(f"{prefix}_rows"),
            F.sum(checksum.cast("decimal(20)")).alias(f"{prefix}_checksum"),
            F.sum(magnitude).alias(f"{prefix}_magnitude"),
            *extra_aggregates,
        )

    finding_sql = f"""CASE WHEN stored_rows = 0 THEN 'missing'
                       WHEN expected_rows = 0 THEN 'orphaned'
                       WHEN expected_rows != stored_rows THEN 'miscounted'
                       WHEN gold_at < silver_at THEN 'outdated'
                       WHEN expected_checksum != stored_checksum
                         OR abs(expected_magnitude - stored_magnitude) > {_FLOAT_TOLERANCE} * expected_magnitude
                       THEN 'different' END AS finding"""
    return (
        summarize_partitions(expected, "expected")
        .join(
            summarize_partitions(
                stored, "stored", F.min("_processed_timestamp").alias("gold_at")
            ),
            partition_cols,
            "full",
        )
        .join(
            silver.groupBy(*partition_cols).agg(
                F.max("_processed_timestamp").alias("silver_at")
            ),
            partition_cols,
            "left",
        )
        .fillna(0, ["expected_rows", "stored_rows"])
        .selectExpr(*partition_cols, "expected_rows", "stored_rows", finding_sql)
        .filter("finding IS NOT NULL")
    )


def late_arrivals(bronze: DataFrame, now: datetime) -> DataFrame:
    """Count clean rows ingested after their event date, per tenant and event date."""
    keys = ["tenant_id", "event_date"]
    clean_rows = filter_clean_rows(bronze, now).withColumns(
        {
            "event_date": to_date_string("event_timestamp"),
            "days_late": epoch_days("_ingest_timestamp")
            - epoch_days("event_timestamp"),
        }
    )
    redelivered_events = (
        clean_rows.groupBy(*EVENT_KEY)
        .agg(
            F.min("_ingest_timestamp").alias("first"),
            F.max("_ingest_timestamp").alias("last"),
        )
        .filter("first < last")
    )
    redelivery_counts = (
        skew_safe_join(
            clean_rows.filter("days_late > 0"), redelivered_events, EVENT_KEY
        )
        .groupBy(*keys)
        .agg(F.expr("count_if(_ingest_timestamp > first) AS repeats"))
    )
    totals = clean_rows.groupBy(*keys).agg(
        F.count("*").alias("delivered_rows"),
        F.expr("count_if(days_late > 0) AS late_rows"),
        F.max("days_late").alias("max_days_late"),
        F.max("_ingest_timestamp").alias("last_ingest"),
    )
    return (
        totals.filter("late_rows > 0")
        .join(redelivery_counts, keys, "left")
        .selectExpr(
            *keys,
            "delivered_rows",
            "late_rows",
            "late_rows - coalesce(repeats, 0) AS late_first_deliveries",
            "coalesce(repeats, 0) AS late_redeliveries",
            "max_days_late",
            "last_ingest",
        )
    )


def estimate_backfill(
    bronze: DataFrame,
    now: datetime,
    date_range: DateRange,
    rules: Sequence[Rule] = RULES,
    *,
    by_ingest_date: bool = False,
) -> DataFrame:
    """Count the rows a backfill would read, reject and write for each day in `date_range`."""

    def aggregate_by_day(df: DataFrame, *aggregates: Column) -> DataFrame:
        rows_in_range = df.filter(date_range.holds("event_timestamp"))
        return rows_in_range.groupBy(
            to_date_string("event_timestamp").alias("event_date")
        ).agg(*aggregates)

    date_spine = bronze.sparkSession.range(
        len(date_range.days()), numPartitions=1
    ).selectExpr(f"string(DATE '{date_range.first}' + int(id)) AS event_date")
    bronze_counts = aggregate_by_day(
        bronze,
        F.count("*").alias("bronze_rows"),
        F.count_if(~is_clean(now, rules)).alias("rejected_rows"),
    )
    columns = ["tenant_id", "event_timestamp"]
    silver_counts = aggregate_by_day(
        build_silver_events_since(
            bronze, now, date_range.start, columns, rules, by_ingest_date=by_ingest_date
        ),
        F.count("*").alias("silver_rows"),
        F.count_distinct("tenant_id").alias("tenant_partitions"),
    )
    return sum_by_key(["event_date"], date_spine, bronze_counts, silver_counts)
