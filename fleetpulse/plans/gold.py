"""Gold job: incrementally refresh the KPI tables from changed silver partitions."""

from collections.abc import Collection
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.config import DEFAULTS, Settings
from fleetpulse.functions.clock import timestamp_literal
from fleetpulse.operators import kpis
from fleetpulse.operators.lineage import find_gold_mismatches
from fleetpulse.operators.sketches import build_daily_sketches
from fleetpulse.plans.maintenance import compact
from fleetpulse.session import run_concurrently
from fleetpulse.sources.lake import Lake
from fleetpulse.sources.partitions import Partition

# KPI builders by gold table name. No KPI spans multiple dates or tenants.
KPIS = {
    "device_health_daily": kpis.device_health_daily,
    "tenant_sla_hourly": kpis.tenant_sla_hourly,
    "reboot_events": kpis.reboot_events,
    "network_performance_daily": kpis.network_performance_daily,
}
# Published sequentially, because the second table derives its device counts from the first.
_DAILY_TABLES = ("device_health_daily", "network_performance_daily")
# The aggregate used to reconcile each gold table with silver.
CONTROL_TOTALS = {
    "device_health_daily": "sum(event_count)",
    "tenant_sla_hourly": "sum(healthy_devices)",
    "reboot_events": "count(DISTINCT device_id)",
    "network_performance_daily": "sum(active_devices)",
}


def find_stale_partitions(lake: Lake) -> set[Partition] | None:
    """Return the silver partitions changed since the last successful gold run, or None if there is no such run."""
    last_run = lake.ledger.last_success("gold")
    if last_run is None:
        return None
    lake.changed_partitions.recover()
    changed_df = lake.changed_partitions.read().filter(
        F.col("logged_at") >= timestamp_literal(last_run)
    )
    return lake.silver.partitions_of(changed_df)


def run_gold(
    lake: Lake, now: datetime, settings: Settings = DEFAULTS, *, full: bool = False
) -> int:
    """Recompute stale gold partitions (all partitions if `full`) and return the number of rows written.

    Partitions with no remaining events are cleared. Unaffected partitions are not rewritten.
    """
    with lake.ledger.attempt("gold") as attempt:
        if lake.silver.unfinished_rewrites():
            raise RuntimeError(
                "silver is in the middle of a rewrite; run the silver job first"
            )
        stale_partitions = None if full else find_stale_partitions(lake)
        events_df = lake.silver.read(stale_partitions)

        def publish_table(name: str, **inputs: DataFrame) -> int:
            table = lake.table(name)
            kpi_df = KPIS[name](events_df, **inputs).withColumn(
                "_processed_timestamp", timestamp_literal(now)
            )
            write_result = table.replace(
                kpi_df,
                table.partitions() if stale_partitions is None else stale_partitions,
            )
            if settings.optimize_after_load:
                compact(table, write_result.partitions)
            return write_result.rows

        def publish_daily_tables() -> int:
            health_table, network_table = _DAILY_TABLES
            row_count = publish_table(health_table)
            return row_count + publish_table(
                network_table,
                device_days=lake.table(health_table).read(stale_partitions),
            )

        if stale_partitions is None or stale_partitions:
            for name in KPIS:
                lake.table(name).recover()
            independent_tasks = (
                partial(publish_table, name)
                for name in KPIS
                if name not in _DAILY_TABLES
            )
            attempt.row_count = sum(
                run_concurrently(lake.spark, publish_daily_tables, *independent_tasks)
            )
            if settings.network_sketches:
                _refresh_sketches(lake, stale_partitions)
    return attempt.row_count


def _refresh_sketches(lake: Lake, stale_partitions: set[Partition] | None) -> None:
    sketches = lake.network_sketches
    sketches.recover()
    if stale_partitions is None or not sketches.exists():
        store_sketches(lake, lake.silver.read(), sketches.partitions())
    else:
        date_partitions = {(day,) for day, _ in stale_partitions}
        store_sketches(lake, lake.silver.read(date_partitions), date_partitions)


def store_sketches(
    lake: Lake, events_df: DataFrame, date_partitions: Collection[Partition] = ()
) -> int:
    """Overwrite the daily network sketches for `date_partitions` and every date in `events_df`."""
    return lake.network_sketches.replace(
        build_daily_sketches(events_df), date_partitions
    ).rows


def audit_gold(lake: Lake) -> DataFrame:
    """Return the gold partitions that do not reconcile with silver, based only on stored rows."""
    events_df = lake.silver.read()
    mismatch_dfs = (
        find_gold_mismatches(
            events_df, build_kpi(events_df), lake.table(name).read()
        ).select(F.lit(name).alias("table_name"), "*")
        for name, build_kpi in KPIS.items()
    )
    return reduce(DataFrame.union, mismatch_dfs)


def compute_control_totals(lake: Lake) -> DataFrame:
    """Return the row count and control total for each stored gold partition."""
    totals_dfs = (
        lake.table(name)
        .read()
        .groupBy(F.lit(name).alias("table_name"), "event_date", "tenant_id")
        .agg(F.count("*").alias("row_count"), F.expr(total_expr).alias("control_total"))
        for name, total_expr in CONTROL_TOTALS.items()
    )
    return reduce(DataFrame.unionByName, totals_dfs)
